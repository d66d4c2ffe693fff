"""Full refreshes of dictionary (lookup) tables, where each fetch replaces a project's existing entries.

Only a complete fetch replaces existing entries, and it does so even when empty. An incomplete fetch leaves
the project's entries unchanged.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed
from leadloom.functions.sql import literal_rows, is_in
from leadloom.operators.chains import newest_complete_chains
from leadloom.run import Run
from leadloom.session import cached, run_concurrently
from leadloom.sinks.tables import Table
from leadloom.sources.crm_records import (
    crm_records,
    parse_enum_items,
    field_metadata_records,
)
from leadloom.sources.pages import filter_well_formed
from leadloom.sources.registry import filter_enabled_pages

EnumFields = Mapping[str, Sequence[str]]


def get_latest_dictionary_pages(run: Run, *dictionary_feeds: Feed) -> DataFrame:
    """Return the pages of each project's latest complete fetch of the given feeds, including unregistered projects."""
    pages_df = run.read(schemas.DICTIONARY_PAGES).filter(
        is_in("feed", (feed.name for feed in dictionary_feeds))
    )
    return pages_df.join(
        newest_complete_chains(pages_df, dictionary_feeds).select("page_id"),
        "page_id",
        "left_semi",
    )


def _refresh_from_pages(
    run: Run,
    feed: Feed,
    parse: Callable[[DataFrame], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    from_all_pages: bool,
    replaces: str = "true",
    **commit_metadata: object,
) -> Table:
    """Replace rows matching the ``replaces`` predicate in each project with a complete fetch in the pending pages.

    With ``from_all_pages``, pages consumed by earlier refreshes are also searched for a complete fetch.
    """
    table = run.table(feed.table)
    label = run.label(f"refresh-{feed.table.name}")
    pending = run.pages(schemas.DICTIONARY_PAGES).waiting_for(table)
    accounts_df = run.read(schemas.CRM_ACCOUNTS)
    if not pending.arrivals and not from_all_pages:
        return table
    pending_pages_df = filter_enabled_pages(pending.pages(), accounts_df, feed)
    pages_df = (
        filter_enabled_pages(pending.table.read(), accounts_df, feed)
        if from_all_pages
        else pending_pages_df
    )
    with cached(parse(pages_df)) as records_df:
        unvalidated_df = parse(pending_pages_df) if from_all_pages else records_df
        complete_pages_df, _ = run_concurrently(
            run.spark,
            partial(newest_complete_chains, pages_df, [feed]),
            partial(run.quarantine, unvalidated_df, label),
        )
        refreshed_projects_df = complete_pages_df.selectExpr(
            "project_id", "true AS is_replaced"
        ).distinct()
        retained_df = (
            table.read()
            .selectExpr("*", f"{replaces} AS is_replaced")
            .join(refreshed_projects_df, refreshed_projects_df.columns, "left_anti")
        )
        new_df = transform(
            records_df.join(complete_pages_df.select("page_id"), "page_id", "left_semi")
        )
        result_df = retained_df.select(*feed.table.columns).union(
            new_df.select(*feed.table.columns)
        )
        table.replace(result_df, label, **pending.facts, **commit_metadata)
    return table


def refresh_dictionary(run: Run, feed: Feed, from_all_pages: bool = False) -> Table:
    parse = partial(crm_records, feed=feed)
    return _refresh_from_pages(
        run,
        feed,
        parse,
        lambda records_df: run.stamped(filter_well_formed(records_df)),
        from_all_pages,
    )


def refresh_enum_dimensions(run: Run, fields: EnumFields = feeds.ENUM_FIELDS) -> Table:
    """Refresh the dimensions named in ``fields`` from their custom fields' enum items, leaving the others unchanged.

    If ``fields`` has changed since the last refresh, previously consumed pages are reprocessed.
    """
    mapping_rows = [
        {"dim_name": name, "uf_id": field}
        for name in fields
        for field in dict.fromkeys(fields[name])
    ]
    mapping_df = run.spark.sql(f"SELECT inline({literal_rows(mapping_rows)})")
    return _refresh_from_pages(
        run,
        feeds.CUSTOM_FIELDS,
        field_metadata_records,
        lambda metadata_df: parse_enum_items(metadata_df).join(mapping_df, "uf_id"),
        from_all_pages=run.stored(feeds.CUSTOM_FIELDS.table).folder.recall(
            "mapping", mapping_rows
        )
        != mapping_rows,
        replaces=is_in("dim_name", fields),
        mapping=mapping_rows,
    )


def status_dictionary_refresh(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Refresh and return the dictionary of lead statuses, deal stages and sources."""
    with Run(spark, data_dir, **options) as run:
        return refresh_dictionary(run, feeds.STATUSES).read()


def category_dictionary_refresh(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Refresh and return the dictionary of deal categories."""
    with Run(spark, data_dir, **options) as run:
        return refresh_dictionary(run, feeds.CATEGORIES).read()


def user_dictionary_refresh(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Refresh and return the dictionary of users, with each user's departments as a comma-separated string."""
    with Run(spark, data_dir, **options) as run:
        return refresh_dictionary(run, feeds.USERS).read()


def enum_dimensions_refresh(
    spark: SparkSession,
    data_dir: str,
    fields: EnumFields = feeds.ENUM_FIELDS,
    **options,
) -> DataFrame:
    """Refresh and return the enum dimensions. ``fields`` maps each dimension to its source custom fields."""
    with Run(spark, data_dir, **options) as run:
        return refresh_enum_dimensions(run, fields).read()
