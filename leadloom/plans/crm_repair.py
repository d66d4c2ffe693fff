"""Backfill failed time slices that the watermark has already passed.

A delta load ingests every valid page, so its watermark advances past failed slices and regular runs never retry them.
A *gap* is the time range of an incomplete request. It is closed, and recorded in ``repaired_gaps``, once a
repair has sent requests for it and all of them have completed.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed
from leadloom.functions.sql import literal, aliased_columns, is_in
from leadloom.operators.chains import REQUEST_KEY, resolve_page_chains
from leadloom.operators.incremental import LoadOrder
from leadloom.operators.joins import null_safe_join
from leadloom.operators.ranges import filter_overlapping
from leadloom.operators.versions import get_min_rows_by_key
from leadloom.plans.crm_loads import read_landed_pages, load_delta
from leadloom.plans.fetching import (
    ClientFactory,
    fetch_and_land_pages,
    read_listed_requests,
)
from leadloom.plans.requests import build_crm_requests
from leadloom.run import Run
from leadloom.schemas import LOAD_TIME_SCHEMA, RECORD_POSITION_SCHEMA, TableSpec, pick
from leadloom.session import run_concurrently, checkpoint_to_parquet
from leadloom.sinks.tables import Table
from leadloom.sources.crm_records import CONTEXT_COLUMNS, crm_records
from leadloom.sources.fetch import TERMINAL_FAILURE_OUTCOMES, FetchPolicy
from leadloom.sources.pages import filter_well_formed
from leadloom.sources.registry import join_registered_projects

_FEED_KEY = ["project_id", "feed"]
_SLICE_BOUNDS = ("slice_start", "slice_end")
_GAP_SCHEMA = pick(schemas.CRM_REQUEST_SCHEMA, *_FEED_KEY, *_SLICE_BOUNDS)

OPEN_GAPS = TableSpec("gaps_under_repair", _GAP_SCHEMA, is_named=False)
REPAIRED_GAPS = TableSpec("repaired_gaps", _GAP_SCHEMA | LOAD_TIME_SCHEMA)
FAILED_REPAIRS = TableSpec(
    "failed_repairs",
    _GAP_SCHEMA
    | pick(schemas.CRM_PAGES.columns, "request_id", "page", "status", "call_outcome"),
)


def crm_gap_repair(
    spark: SparkSession,
    data_dir: str,
    connect: ClientFactory = None,
    policy: FetchPolicy | None = None,
    **options,
) -> DataFrame:
    """Refetch the time ranges of failed requests and stage the record versions that the watermark skipped.

    Pending pages are loaded first. If the ``fetch_requests`` input is provided, its requests that overlap a gap are
    sent; otherwise the gaps themselves are requested. From completed requests, each distinct record that falls in a gap
    and is missing from staging is appended. Failed requests overwrite the ``failed_repairs`` table, and the next repair
    retries their gaps.

    Returns the ``feed``, ``project_id``, ``id``, ``change_time`` and ``stage`` of each appended record.
    """
    with Run(spark, data_dir, **options) as run:
        label = run.label("repair")
        delta_feeds = feeds.CORE_DELTA_FEEDS
        load_tasks = (partial(load_delta, run, feed) for feed in delta_feeds)
        gaps, *staging_tables = run_concurrently(
            spark, partial(_snapshot_open_gaps, run, label), *load_tasks
        )

        listed_requests = read_listed_requests(run)
        slices = (
            gaps
            if listed_requests is None
            else filter_overlapping(listed_requests, gaps, _FEED_KEY, *_SLICE_BOUNDS)
        )
        calls = fetch_and_land_pages(
            run,
            schemas.REPAIR_PAGES,
            build_crm_requests(run, delta_feeds, slices),
            connect,
            policy,
        )
        repair_tasks = (
            partial(_stage_missing_versions, run, feed, staging, calls, gaps)
            for feed, staging in zip(delta_feeds, staging_tables)
        )
        appended_dfs = run_concurrently(spark, *repair_tasks)
        _close_gaps(run, gaps, calls, label)
        return reduce(DataFrame.union, appended_dfs)


def _snapshot_open_gaps(run: Run, label: str) -> DataFrame:
    """Return the gaps not closed by an earlier repair, persisting them so that a restart processes the same set."""
    table = run.table(OPEN_GAPS)
    if not table.holds(label):
        pages = read_landed_pages(run, *feeds.CORE_DELTA_FEEDS)
        completed_requests = resolve_page_chains(pages, feeds.CORE_DELTA_FEEDS).filter(
            "on_chain AND outcome = 'end'"
        )
        request_ranges = pages.groupBy(*REQUEST_KEY).agg(
            *aliased_columns(slice_start="min(slice_start)", slice_end="max(slice_end)")
        )
        gaps = (
            request_ranges.join(completed_requests, REQUEST_KEY, "left_anti")
            .filter("slice_start <= slice_end")
            .select(*_GAP_SCHEMA)
        )
        table.replace(
            gaps.subtract(run.read(REPAIRED_GAPS).select(*_GAP_SCHEMA)), label
        )
    return table.written_by(label)


def _stage_missing_versions(
    run: Run, feed: Feed, staging: Table, calls: DataFrame, gaps: DataFrame
) -> DataFrame:
    label = run.label(f"repair-{feed.table.name}")
    columns = list(feed.final.columns)
    if not staging.holds(label):
        with run.screened(
            crm_records(calls, feed, context=[*CONTEXT_COLUMNS, "request_id"]), label
        ) as records:
            completed_df = filter_well_formed(records).join(
                calls.filter("call_outcome = 'end'"), REQUEST_KEY, "left_semi"
            )
            eligible_df = join_registered_projects(
                completed_df, run.read(schemas.CRM_ACCOUNTS), "load_start"
            ).filter(f"{feed.change_time} BETWEEN load_start AND {literal(run.cutoff)}")
            in_gaps_df = filter_overlapping(
                eligible_df, gaps, _FEED_KEY, feed.change_time, feed.change_time
            )
            deduplicated_df = checkpoint_to_parquet(
                get_min_rows_by_key(
                    in_gaps_df,
                    columns,
                    list(RECORD_POSITION_SCHEMA),
                    RECORD_POSITION_SCHEMA,
                )
            )
        missing_df = null_safe_join(
            deduplicated_df,
            _read_staged_in_range(staging, deduplicated_df, feed.change_time),
            columns,
            "left_anti",
        )
        if "ingest_seq" in feed.table.columns:
            missing_df = LoadOrder(deduplicated_df).after(staging.summary(), missing_df)
        staging.append(run.stamped(missing_df), label)
    return staging.written_by(label).selectExpr(
        f"{literal(feed.name)} AS feed",
        "project_id",
        "string(id) AS id",
        f"{feed.change_time} AS change_time",
        f"{'status_id' if feed == feeds.LEADS else 'stage_id'} AS stage",
    )


def _read_staged_in_range(
    staging: Table, records: DataFrame, time_column: str
) -> DataFrame:
    """Read the staged rows in the time range of ``records``. Predicate pushdown lets the scan skip older files."""
    min_time, max_time = records.selectExpr(
        f"min({time_column})", f"max({time_column})"
    ).first()
    return staging.read().filter(
        f"{time_column} BETWEEN {literal(min_time)} AND {literal(max_time)}"
    )


def _close_gaps(run: Run, gaps: DataFrame, calls: DataFrame, label: str) -> None:
    repaired_table = run.table(REPAIRED_GAPS)
    if not repaired_table.holds(label):
        failed_calls = run.publish(
            FAILED_REPAIRS,
            calls.filter(is_in("call_outcome", TERMINAL_FAILURE_OUTCOMES)),
        )
        refetched_gaps = filter_overlapping(
            gaps, calls.filter("call_outcome = 'end'"), _FEED_KEY, *_SLICE_BOUNDS
        )
        repaired_table.append(
            run.stamped(
                refetched_gaps.subtract(
                    filter_overlapping(gaps, failed_calls, _FEED_KEY, *_SLICE_BOUNDS)
                )
            ),
            label,
        )
