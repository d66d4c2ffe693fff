"""Audits for data that regular runs silently skip or leave unattributed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed
from leadloom.functions.money import total_spend
from leadloom.functions.sql import all_not_null, aliased_columns
from leadloom.functions.times import seconds_between
from leadloom.operators.chains import REQUEST_KEY, resolve_page_chains
from leadloom.operators.groups import (
    RegularGroups,
    apply_by_group,
    following,
    running_sum,
)
from leadloom.operators.joins import null_safe_join
from leadloom.operators.star import AD_KEY
from leadloom.operators.tasks import IS_CLOSING, IS_STATUS_CHANGE, TASK_KEY
from leadloom.operators.versions import ENTITY_KEY, get_min_rows_by_key
from leadloom.plans.crm_loads import read_landed_pages
from leadloom.run import Run
from leadloom.schemas import AD_ACCOUNT_SCHEMA
from leadloom.sources.crm_records import crm_records
from leadloom.sources.pages import filter_well_formed
from leadloom.sources.registry import registered_ad_accounts


def crm_slice_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List requested time ranges that are not covered by any completed request.

    A delta load still advances its high-water mark past these gaps, so they must be backfilled manually.
    """
    pages = Run(spark, data_dir, **options).read(schemas.CRM_PAGES)
    feed_key = ["project_id", "feed"]
    completed_requests = (
        resolve_page_chains(pages)
        .filter("on_chain AND outcome = 'end'")
        .selectExpr(*REQUEST_KEY, "1 AS is_complete")
    )
    boundaries = (
        pages.groupBy(*REQUEST_KEY)
        .agg(*aliased_columns(starts="min(slice_start)", ends="max(slice_end)"))
        .filter("starts < ends")
        .join(completed_requests, REQUEST_KEY, "left")
        .selectExpr(
            *feed_key,
            "coalesce(is_complete, 0) AS is_complete",
            "explode(map(starts, 1, ends, -1)) AS (time, sign)",
        )
    )

    def find_gaps(df: DataFrame, groups: RegularGroups) -> DataFrame:
        deltas = df.groupBy(*feed_key, "time").agg(
            *aliased_columns(asking="sum(sign)", answering="sum(sign * is_complete)")
        )
        running_counts = groups.scan(
            deltas,
            ["time"],
            asked=running_sum("asking"),
            answered=running_sum("answering"),
        )
        was_gap = "asked - asking > 0 AND answered - answering = 0"
        transitions = running_counts.selectExpr(
            "*", "asked > 0 AND answered = 0 AS is_gap"
        ).filter(f"is_gap != ({was_gap})")
        return groups.scan(transitions, ["time"], gap_end=following("time")).filter(
            "is_gap"
        )

    return apply_by_group(boundaries, feed_key, find_gaps, sized_by=pages).selectExpr(
        *feed_key,
        "time AS gap_start",
        "gap_end",
        f"{seconds_between('time', 'gap_end')} AS missing_seconds",
    )


def changes_behind_mark(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List landed deal and lead versions that are missing from staging but predate the delta load's high-water mark."""
    run = Run(spark, data_dir, **options)
    version_key = [*ENTITY_KEY, "date_modify"]

    def find_missed_versions(feed: Feed) -> DataFrame:
        staging = run.read(feed.table)
        landed = filter_well_formed(
            crm_records(read_landed_pages(run, feed), feed)
        ).filter(all_not_null("id", "date_modify"))
        unstaged = (
            landed.groupBy(*version_key)
            .agg(*aliased_columns(feed="min(feed)", page_id="max(page_id)"))
            .join(staging.select(*version_key).distinct(), version_key, "left_anti")
        )
        watermarks = staging.groupBy("project_id").agg(
            *aliased_columns(mark="max(date_modify)")
        )
        return null_safe_join(unstaged, watermarks, ["project_id"]).filter(
            "date_modify < mark"
        )

    return reduce(
        DataFrame.union, map(find_missed_versions, (feeds.DEALS, feeds.LEADS))
    ).select("feed", *version_key, "mark", "page_id")


def reopened_tasks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List tasks that were reopened after they were last closed. Their histories are no longer fetched."""
    status_changes = (
        Run(spark, data_dir, **options)
        .read(schemas.TASK_HISTORY)
        .filter(IS_STATUS_CHANGE)
    )
    last_non_closing_expr = (
        f"max(struct(created_date, value_after)) FILTER (WHERE NOT ({IS_CLOSING}))"
    )
    return (
        status_changes.groupBy(*TASK_KEY)
        .agg(
            *aliased_columns(
                last_closed=f"max(created_date) FILTER (WHERE {IS_CLOSING})",
                last_other=last_non_closing_expr,
            )
        )
        .filter("last_other.created_date > last_closed")
        .selectExpr(
            *TASK_KEY,
            "last_closed",
            "last_other.created_date AS last_change",
            "last_other.value_after AS status",
        )
    )


def unregistered_ad_accounts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """List ad accounts that have history but no valid registry entry, and so are never refreshed."""
    run = Run(spark, data_dir, **options)
    return (
        run.read_ad_history()
        .groupBy(*AD_ACCOUNT_SCHEMA)
        .agg(
            *aliased_columns(
                history_rows="count(*)", last_day="max(date)", spend=total_spend()
            )
        )
        .join(
            registered_ad_accounts(run.ad_accounts()),
            list(AD_ACCOUNT_SCHEMA),
            "left_anti",
        )
    )


def unkeyed_ad_spend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate facts with no ad key in the star schema because the ad first appeared under another account or source."""
    history = Run(spark, data_dir, **options).read_ad_history()
    ad_totals = history.groupBy(*AD_KEY, "account_id", "source_id").agg(
        *aliased_columns(
            fact_rows="count(*)", spend=total_spend(), first_row="min(ingest_seq)"
        )
    )
    first_seen = get_min_rows_by_key(
        ad_totals, AD_KEY, ["first_row"], ["first_row", "account_id", "source_id"]
    )
    return (
        null_safe_join(
            ad_totals,
            first_seen.toDF(
                *AD_KEY, "keyed_row", "keyed_account_id", "keyed_source_id"
            ),
            AD_KEY,
        )
        .filter("first_row != keyed_row")
        .drop("first_row", "keyed_row")
    )
