"""Streaming jobs over landed pages."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed
from leadloom.functions.sql import all_not_null, literal, aliased_columns, safe_divide
from leadloom.operators.versions import ENTITY_KEY, greatest_rows, latest_versions
from leadloom.run import Run
from leadloom.schemas import (
    AD_DAY_SCHEMA,
    LOAD_TIME_SCHEMA,
    LONG,
    RECORD_POSITION_SCHEMA,
    TEXT,
    TIME,
    TableSpec,
    pick,
)
from leadloom.session import cached, run_concurrently
from leadloom.sinks.tables import KeyedTable
from leadloom.sources.ad_records import parse_ad_records
from leadloom.sources.crm_records import crm_records
from leadloom.sources.pages import HTTP_OK, filter_well_formed
from leadloom.sources.registry import filter_enabled_pages, filter_registered_ad_pages
from leadloom.streaming.streams import process_available_batches, read_stream

_AD_DAY_KEY = ("project_name", "account_id", "source_id", "ad_id", "date")
_HEALTH_KEY = {"feed": TEXT, "window_start": TIME, "project_id": TEXT}
_HEALTH_COUNTS = ("attempts", "http_failures", "throttled")
_THROTTLING_STATUSES = (429, 503)

LIVE_LEADS = TableSpec("live_leads", schemas.LEAD_SCHEMA | RECORD_POSITION_SCHEMA)
LIVE_SOCIAL_DAYS = TableSpec(
    "live_social_days",
    pick(AD_DAY_SCHEMA, *_AD_DAY_KEY, "ad_name", *feeds.SOCIAL.fact_measures)
    | RECORD_POSITION_SCHEMA,
)
FEED_HEALTH = TableSpec(
    "feed_health", _HEALTH_KEY | dict.fromkeys(_HEALTH_COUNTS, LONG)
)


def stream_page_ingest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append deals, leads and stage events from landed pages to three staging tables, each exactly once.

    Returns the source page and position, feed, project, id, change time and stage of every row in those tables.
    """
    run = Run(spark, data_dir, **options)
    tables = {
        feed.name: run.table(
            TableSpec(
                f"live_{feed.table.name}",
                RECORD_POSITION_SCHEMA | feed.final.columns | LOAD_TIME_SCHEMA,
            )
        )
        for feed in feeds.CORE_DELTA_FEEDS
    }

    def ingest_feed(feed: Feed, pages: DataFrame, label: str) -> None:
        with run.screened(crm_records(pages, feed), f"{label}-{feed.name}") as records:
            tables[feed.name].append(run.stamped(filter_well_formed(records)), label)

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(
            filter_enabled_pages(
                batch, run.read(schemas.CRM_ACCOUNTS), *feeds.CORE_DELTA_FEEDS
            )
        ) as pages:
            run_concurrently(
                spark,
                *(
                    partial(ingest_feed, feed, pages, label)
                    for feed in feeds.CORE_DELTA_FEEDS
                ),
            )

    def read_summary(feed: Feed) -> DataFrame:
        return (
            tables[feed.name]
            .read()
            .selectExpr(
                *RECORD_POSITION_SCHEMA,
                f"{literal(feed.name)} AS feed",
                "project_id",
                "string(id) AS id",
                f"{feed.change_time} AS change_time",
                f"{'status_id' if feed == feeds.LEADS else 'stage_id'} AS stage",
            )
        )

    process_available_batches(
        run,
        "page_ingest",
        read_stream(run, schemas.CRM_PAGES, "page_ingest"),
        process_batch,
    )
    return reduce(DataFrame.union, map(read_summary, feeds.CORE_DELTA_FEEDS))


def _upsert_records(
    run: Run,
    table: KeyedTable,
    seed_rows: DataFrame,
    records: DataFrame,
    valid_condition: str,
) -> DataFrame:
    """Seed a table and upsert a stream of records. Seed rows have a null ``page_id``, so they rank last in ties."""
    table.table.start(
        lambda: seed_rows.selectExpr("*", "NULL AS page_id", "NULL AS position")
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        with run.screened(batch, label):
            table.upsert(filter_well_formed(batch).filter(valid_condition), label)

    process_available_batches(run, table.table.spec.name, records, process_batch)
    return table.read().drop("position")


def stream_current_leads(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert leads from raw pages into a table seeded from staging. The latest version replaces the entire row."""
    run = Run(spark, data_dir, **options)
    keep_latest = partial(
        greatest_rows,
        keys=ENTITY_KEY,
        rank=["date_modify", *RECORD_POSITION_SCHEMA],
        columns=LIVE_LEADS.columns,
    )
    raw_pages = read_stream(run, schemas.CRM_PAGES, LIVE_LEADS.name)
    pages = filter_enabled_pages(raw_pages, run.read(schemas.CRM_ACCOUNTS), feeds.LEADS)
    seed_rows = latest_versions(run.read(schemas.LEADS_STAGING), schemas.LEAD_SCHEMA)
    table = KeyedTable(run.table(LIVE_LEADS), keep_latest)
    return _upsert_records(
        run,
        table,
        seed_rows,
        crm_records(pages, feeds.LEADS),
        all_not_null("id", "date_modify"),
    )


def stream_social_day_upsert(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Maintain one row per social ad and day, seeded from history. The last landed metrics overwrite earlier ones."""
    run = Run(spark, data_dir, **options)
    keep_latest = partial(
        greatest_rows,
        keys=_AD_DAY_KEY,
        rank=list(RECORD_POSITION_SCHEMA),
        columns=LIVE_SOCIAL_DAYS.columns,
    )
    pages = filter_registered_ad_pages(
        read_stream(run, schemas.AD_PAGES, LIVE_SOCIAL_DAYS.name), run.ad_accounts()
    )
    history = run.read_ad_history(feeds.SOCIAL).filter(all_not_null(*_AD_DAY_KEY))
    seed_rows = greatest_rows(
        history,
        _AD_DAY_KEY,
        ["ingest_seq"],
        schemas.omit(LIVE_SOCIAL_DAYS.columns, *RECORD_POSITION_SCHEMA),
    )
    table = KeyedTable(run.table(LIVE_SOCIAL_DAYS), keep_latest)
    return _upsert_records(
        run,
        table,
        seed_rows,
        parse_ad_records(pages, feeds.SOCIAL),
        all_not_null(*_AD_DAY_KEY),
    )


def stream_feed_health(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count fetch failures and rate-limited calls per CRM feed in one-hour windows that slide every 15 minutes.

    Counts are stored per project, which keeps the number of failing projects exact across batches.
    """
    run = Run(spark, data_dir, **options)
    sums = {name: f"sum({name})" for name in _HEALTH_COUNTS}
    window_counts = KeyedTable(
        run.table(FEED_HEALTH),
        lambda df: df.groupBy(*_HEALTH_KEY).agg(*aliased_columns(**sums)),
    )
    attempts = read_stream(run, schemas.CRM_PAGES, FEED_HEALTH.name).selectExpr(
        "feed",
        "window(fetched_at, '1 hour', '15 minutes').start AS window_start",
        "project_id",
        "1 AS attempts",
        f"IF(status = {HTTP_OK}, 0, 1) AS http_failures",
        f"IF(status IN {_THROTTLING_STATUSES}, 1, 0) AS throttled",
    )
    process_available_batches(run, FEED_HEALTH.name, attempts, window_counts.upsert)
    return (
        window_counts.read()
        .groupBy("feed", "window_start")
        .agg(*aliased_columns(**sums, failing_projects="count_if(http_failures > 0)"))
        .selectExpr("*", f"{safe_divide('http_failures', 'attempts')} AS failure_rate")
    )
