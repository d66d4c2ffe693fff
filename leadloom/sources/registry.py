"""Manually maintained registries of CRM projects and ad accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.feeds import ALL_FEEDS, PLATFORMS, Feed
from leadloom.functions.sql import (
    all_not_null,
    literal,
    literal_rows,
    aliased_columns,
    is_in,
    struct,
)
from leadloom.functions.text import split_comma_list
from leadloom.session import get_size_in_bytes
from leadloom.settings import CRM_BACKFILL_START, DEFAULT_EXPORT_DIRECTORY

MAX_BROADCAST_REGISTRY_BYTES = 1 << 20

_PROJECT_ROW = struct(*schemas.omit(schemas.CRM_ACCOUNTS.columns, "project_id"))


def broadcast_if_small_registry(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df``, which has a few rows per registry row, if the registry's files are small.

    This avoids a heavily skewed shuffle by project or account. Registries above the size limit are still shuffled.
    """
    return (
        F.broadcast(df)
        if get_size_in_bytes(accounts) <= MAX_BROADCAST_REGISTRY_BYTES
        else df
    )


def get_registered_projects(accounts: DataFrame) -> DataFrame:
    """Return one row per project that has a name and no conflicting registry rows.

    Adds ``load_start``, the start of the initial load, and ``folder``, the export directory.
    """
    return (
        accounts.filter(all_not_null("project_id"))
        .groupBy("project_id")
        .agg(
            *aliased_columns(
                entry=f"max({_PROJECT_ROW})",
                agreed=f"min({_PROJECT_ROW}) <=> max({_PROJECT_ROW})",
            )
        )
        .filter("agreed AND entry.project_name IS NOT NULL")
        .selectExpr(
            "project_id",
            "entry.*",
            f"coalesce(entry.start_date, {literal(CRM_BACKFILL_START)}) AS load_start",
            f"""concat(coalesce(nullif(entry.export_directory, ''), {literal(DEFAULT_EXPORT_DIRECTORY)}),
                       '/', entry.project_name) AS folder""",
        )
    )


def join_registered_projects(
    df: DataFrame, accounts: DataFrame, *columns: str
) -> DataFrame:
    """Inner join ``df`` to ``get_registered_projects``, adding the given project columns or expressions."""
    projects = get_registered_projects(accounts).selectExpr("project_id", *columns)
    return df.join(broadcast_if_small_registry(projects, accounts), "project_id")


def enabled_feeds(accounts: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per registered project and feed, excluding feeds in the project's ``exception_tables``."""
    feed_metadata = literal_rows(
        {
            "feed": feed.name,
            "load_mode": feed.load_mode,
            "target_table": feed.table.name,
            "delta_field": feed.delta_field,
            "endpoint": feed.endpoint,
            "record_path": feed.record_path,
            "entity_type_id": feed.entity_type_id,
        }
        for feed in feeds
    )
    return (
        get_registered_projects(accounts)
        .selectExpr("*", f"inline({feed_metadata})")
        .filter(f"NOT array_contains({split_comma_list('exception_tables')}, feed)")
    )


def filter_enabled_pages(
    pages: DataFrame, accounts: DataFrame, *feeds: Feed
) -> DataFrame:
    """Return the pages of ``feeds`` whose project is registered and has that feed enabled."""
    feed_pages = pages.filter(is_in("feed", (feed.name for feed in feeds)))
    enabled = broadcast_if_small_registry(enabled_feeds(accounts, feeds), accounts)
    return feed_pages.join(enabled, ["project_id", "feed"], "left_semi")


def registry_problems(accounts: DataFrame) -> DataFrame:
    """Return the distinct CRM registry rows that need manual review, each with its first ``problem``."""
    distinct_accounts = accounts.distinct()
    variant_counts = distinct_accounts.groupBy("project_id").agg(
        *aliased_columns(variants="count(*)")
    )
    known_feeds = f"array('', {', '.join(literal(feed.name) for feed in ALL_FEEDS)})"
    problem = f"""CASE
        WHEN project_id IS NULL THEN 'no_project_id'
        WHEN variants > 1 THEN 'conflicting_rows'
        WHEN project_name IS NULL THEN 'no_project_name'
        WHEN size(array_except({split_comma_list("exception_tables")}, {known_feeds})) > 0 THEN 'unknown_feed' END"""
    return (
        distinct_accounts.join(variant_counts, "project_id", "left")
        .selectExpr(*schemas.CRM_ACCOUNTS.columns, f"{problem} AS problem")
        .filter(all_not_null("problem"))
    )


def registered_ad_accounts(accounts: DataFrame) -> DataFrame:
    """Return the distinct ad accounts that have all required fields and a supported platform."""
    return (
        accounts.selectExpr(
            "project_name", "lower(source_name) AS platform", "account_id", "source_id"
        )
        .filter(
            f"{all_not_null(*schemas.AD_ACCOUNT_SCHEMA)} AND {is_in('platform', (platform.name for platform in PLATFORMS))}"
        )
        .distinct()
    )


def filter_registered_ad_pages(pages: DataFrame, accounts: DataFrame) -> DataFrame:
    registered = broadcast_if_small_registry(registered_ad_accounts(accounts), accounts)
    return pages.join(registered, list(schemas.AD_ACCOUNT_SCHEMA), "left_semi")
