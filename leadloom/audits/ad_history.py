"""Audits of ad history refreshes: restated metrics, dropped rows and date gaps."""

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.functions.money import total, total_spend
from leadloom.functions.sql import all_not_null, aliased_columns
from leadloom.operators.ad_history import find_refetched_days
from leadloom.operators.groups import RegularGroups, following
from leadloom.operators.joins import broadcast_if_small
from leadloom.run import Run
from leadloom.schemas import AD_ACCOUNT_SCHEMA, AD_DAY_SCHEMA
from leadloom.session import checkpoint
from leadloom.sources.ad_records import CONTEXT_COLUMNS, parse_ad_records
from leadloom.sources.pages import IS_VALID_PAGE, filter_well_formed


def search_collapse_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report metrics lost per account and day by deduplicating identical rows of different ads in a search ad group."""
    pages = Run(spark, data_dir, **options).read(schemas.AD_PAGES)
    records = checkpoint(
        parse_ad_records(
            pages, feeds.SEARCH, context=[*CONTEXT_COLUMNS, "request_id"]
        ).drop("raw")
    )
    latest_pages = (
        records.filter(IS_VALID_PAGE)
        .groupBy(*AD_ACCOUNT_SCHEMA, "request_id")
        .agg(*aliased_columns(page_id="max(page_id)"))
    )
    return (
        filter_well_formed(records)
        .join(latest_pages.select("page_id"), "page_id", "left_semi")
        .groupBy(*AD_DAY_SCHEMA)
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("project_name", "account_id", "source_id", "date")
        .agg(
            *aliased_columns(
                records="sum(copies)",
                kept_rows="count(*)",
                spend=total_spend("spend * copies"),
                lost_impressions=total("impressions * (copies - 1)"),
                lost_spend=total_spend("spend * (copies - 1)"),
            )
        )
    )


def ad_last_day_restatement(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare stored and refetched metrics per ad for each account's last stored day, before a refresh overwrites it."""
    run = Run(spark, data_dir, **options)
    history = run.read_ad_history()
    context = [*CONTEXT_COLUMNS, "slice_start", "slice_end"]
    records = checkpoint(
        parse_ad_records(
            run.read(schemas.AD_PAGES), *feeds.PLATFORMS, context=context
        ).drop("raw")
    )
    refetched_days = checkpoint(
        find_refetched_days(
            history.groupBy(*AD_ACCOUNT_SCHEMA).agg(*aliased_columns(mark="max(date)")),
            records,
        )
    )
    combined = history.selectExpr(*AD_DAY_SCHEMA, "false AS is_new").union(
        filter_well_formed(records).selectExpr(*AD_DAY_SCHEMA, "true")
    )
    change_type_expr = """CASE
        WHEN old_clicks IS NULL THEN 'added'
        WHEN new_clicks IS NULL THEN 'removed'
        WHEN old_clicks = new_clicks AND old_spend = new_spend THEN 'same'
        ELSE 'restated' END"""
    return (
        combined.join(
            broadcast_if_small(refetched_days), refetched_days.columns, "left_semi"
        )
        .distinct()
        .groupBy(*AD_ACCOUNT_SCHEMA, "ad_id", "date")
        .agg(
            *aliased_columns(
                old_clicks="sum(coalesce(clicks, 0)) FILTER (WHERE NOT is_new)",
                new_clicks="sum(coalesce(clicks, 0)) FILTER (WHERE is_new)",
                old_spend="sum(coalesce(spend, 0)) FILTER (WHERE NOT is_new)",
                new_spend="sum(coalesce(spend, 0)) FILTER (WHERE is_new)",
            )
        )
        .selectExpr("*", f"{change_type_expr} AS change")
    )


def ad_history_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find date gaps before each ad account's high-water mark, which later refreshes will not backfill."""
    history = Run(spark, data_dir, **options).read_ad_history()
    daily_spend = (
        history.filter(all_not_null("date"))
        .groupBy(*AD_ACCOUNT_SCHEMA, "date")
        .agg(*aliased_columns(spend=total_spend()))
    )
    return (
        RegularGroups(list(AD_ACCOUNT_SCHEMA))
        .scan(daily_spend, ["date"], later=following("struct(date, spend)"))
        .filter("datediff(later.date, date) > 1")
        .selectExpr(
            *AD_ACCOUNT_SCHEMA,
            "date + 1 AS gap_start",
            "later.date - 1 AS gap_end",
            "datediff(later.date, date) - 1 AS missing_days",
            "spend AS spend_before",
            "later.spend AS spend_after",
        )
    )
