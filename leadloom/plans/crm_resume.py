"""A resumable CRM load that tracks individual requests and never advances past a failed slice.

The delta load ingests every valid page, so its watermark can pass a failed slice, which the next
run will not request again. This load holds back everything after the first incomplete request
for each project and feed, and records the accepted requests in a ledger table.

The ledger acts as a write-ahead log: each batch of requests is committed to it before its records
are staged under the same label. On startup, a load appends only the batches missing from staging.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed
from leadloom.functions.sql import all_not_null, literal, aliased_columns
from leadloom.operators.chains import REQUEST_KEY, resolve_page_chains
from leadloom.operators.incremental import assign_ingest_seq
from leadloom.operators.joins import null_safe_join
from leadloom.plans.crm_loads import read_landed_pages
from leadloom.run import Run
from leadloom.schemas import LONG, TEXT, TIME, TableSpec
from leadloom.session import cached, run_concurrently
from leadloom.sinks.folders import APPEND
from leadloom.sources.crm_records import crm_records
from leadloom.sources.inputs import no_rows
from leadloom.sources.pages import filter_well_formed

_FEED_KEY = ["project_id", "feed"]
_REQUEST_RANGE_SCHEMA = {
    "project_id": TEXT,
    "feed": TEXT,
    "request_id": LONG,
    "slice_start": TIME,
    "slice_end": TIME,
}

LOADED_PAGES = TableSpec(
    "loaded_pages", _REQUEST_RANGE_SCHEMA | {"page_start": LONG, "page_id": LONG}
)
HELD_REQUESTS = TableSpec("held_requests", _REQUEST_RANGE_SCHEMA | {"gap_start": TIME})


def load_requests(
    run: Run, feeds_to_stage: Sequence[Feed] = feeds.CORE_DELTA_FEEDS
) -> None:
    """Determine which landed requests can be loaded, and stage their records for ``feeds_to_stage``."""
    if not run.table(LOADED_PAGES).holds(run.label("requests")):
        _plan_batch(run, run.label("requests"))
    run_concurrently(
        run.spark, *(partial(_stage_batches, run, feed) for feed in feeds_to_stage)
    )


def crm_load_resume(
    spark: SparkSession, data_dir: str, inherit_staging: bool = False, **options
) -> DataFrame:
    """Load completed requests in two runs, and report progress per project and feed.

    The first run stops after staging deals. The second resumes from the persisted state alone and
    loads the rest, exactly as it would after a crash. Staging starts empty unless
    ``inherit_staging`` is set, in which case it starts from the input tables.
    """
    initial_run = Run(spark, data_dir, **options)
    for feed in () if inherit_staging else feeds.CORE_DELTA_FEEDS:
        initial_run.table(feed.table).start(partial(no_rows, spark, feed.table.columns))
    load_requests(initial_run, [feeds.DEALS])
    with Run(
        spark, data_dir, **options | {"output": initial_run.output}
    ) as resumed_run:
        load_requests(resumed_run)
        return summarize_load_progress(resumed_run)


def summarize_load_progress(run: Run) -> DataFrame:
    """Return the first gap, loaded and held request counts, row count and latest loaded time per project and feed."""
    progress = run.read(HELD_REQUESTS).selectExpr(
        *_FEED_KEY, "'held' AS kind", "gap_start AS time"
    )
    progress = progress.union(
        run.read(LOADED_PAGES)
        .filter("page_start = 0")
        .selectExpr(*_FEED_KEY, "'loaded'", "slice_end")
    )
    batch_labels = [
        batch.label
        for batch in run.stored(LOADED_PAGES).folder.commits()
        if batch.mode == APPEND
    ]
    for feed in feeds.CORE_DELTA_FEEDS:
        staged_df = run.table(feed.table).written_by(*batch_labels)
        progress = progress.union(
            staged_df.selectExpr("project_id", literal(feed.name), "'row'", "NULL")
        )
    return progress.groupBy(*_FEED_KEY).agg(
        *aliased_columns(
            gap_start="min(time) FILTER (WHERE kind = 'held')",
            requests_loaded="count_if(kind = 'loaded')",
            requests_held="count_if(kind = 'held')",
            rows_loaded="count_if(kind = 'row')",
            loaded_until="max(time) FILTER (WHERE kind = 'loaded')",
        )
    )


def _plan_batch(run: Run, label: str) -> None:
    """Save the held requests for the next fetch, then append the pages of the remaining requests to the ledger."""
    ledger = run.table(LOADED_PAGES)
    loaded_requests = ledger.read().filter("page_start = 0").select(*REQUEST_KEY)
    pages = read_landed_pages(run, *feeds.CORE_DELTA_FEEDS).join(
        loaded_requests, REQUEST_KEY, "left_anti"
    )
    page_chains = resolve_page_chains(pages, feeds.CORE_DELTA_FEEDS).filter("on_chain")
    requests = (
        pages.groupBy(*REQUEST_KEY)
        .agg(
            *aliased_columns(slice_start="min(slice_start)", slice_end="max(slice_end)")
        )
        .filter(all_not_null("slice_start", "slice_end"))
        .join(
            page_chains.filter("outcome = 'end'").selectExpr(
                *REQUEST_KEY, "true AS is_complete"
            ),
            REQUEST_KEY,
            "left",
        )
    )
    gaps = (
        requests.filter("is_complete IS NULL")
        .groupBy(*_FEED_KEY)
        .agg(*aliased_columns(gap_start="min(slice_start)"))
    )
    is_held = "is_complete IS NULL OR (slice_end > gap_start) <=> true"
    with cached(
        null_safe_join(requests, gaps, _FEED_KEY, "left").selectExpr(
            "*", f"{is_held} AS is_held"
        )
    ) as flagged_requests:
        run.table(HELD_REQUESTS).replace(flagged_requests.filter("is_held"), label)
        ledger.append(
            page_chains.join(flagged_requests.filter("NOT is_held"), REQUEST_KEY), label
        )


def _stage_batches(run: Run, feed: Feed) -> None:
    """Append the records of every ledger batch that is not yet in the feed's staging table."""
    ledger = run.table(LOADED_PAGES)
    staging = run.table(feed.table)
    staged_labels = {commit.label for commit in staging.folder.commits()}
    for batch in ledger.folder.commits():
        if batch.mode == APPEND and batch.label not in staged_labels:
            page_ids = (
                ledger.written_by(batch.label)
                .filter(f"feed = {literal(feed.name)}")
                .select("page_id")
            )
            pages = run.read(schemas.CRM_PAGES).join(page_ids, "page_id", "left_semi")
            with run.screened(
                crm_records(pages, feed), f"{batch.label}-{feed.name}"
            ) as records:
                valid_df = filter_well_formed(records)
                if "ingest_seq" in feed.table.columns:
                    valid_df = assign_ingest_seq(valid_df, staging.summary())
                staging.append(run.stamped(valid_df), batch.label)
