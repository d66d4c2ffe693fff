"""Streaming jobs over staged deal and lead versions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.functions.sql import all_not_null
from leadloom.functions.times import to_date, seconds_between
from leadloom.operators.versions import latest_versions
from leadloom.run import Run
from leadloom.schemas import LONG, TEXT, TIME, TableSpec
from leadloom.sinks.tables import KeyedTable
from leadloom.streaming.streams import (
    append_new_rows,
    process_available_batches,
    month_partition_filter,
    month_key,
    read_stream,
    dedup_table_spec,
)

# The lead and deal columns needed for matching. ``deal_id`` is null for leads.
_OBSERVATION_SCHEMA = {
    "project_id": TEXT,
    "lead_id": LONG,
    "deal_id": LONG,
    "created": TIME,
}

LIVE_DEALS = TableSpec(
    "live_deals", schemas.DEALS_STAGING.columns | {"versions_seen": LONG}
)
OBSERVATIONS = dedup_table_spec("lead_and_deal_sightings", _OBSERVATION_SCHEMA)
MATCHES = TableSpec(
    "lead_deal_matches",
    {
        "project_id": TEXT,
        "deal_id": LONG,
        "lead_id": LONG,
        "lead_created": TIME,
        "deal_created": TIME,
        "wait_seconds": LONG,
    },
)


def stream_current_deals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain each deal's latest version and version count from the stream of staged rows."""
    run = Run(spark, data_dir, **options)
    keep_latest = partial(
        latest_versions,
        columns=schemas.DEALS_STAGING.columns,
        versions_seen="sum(versions_seen)",
    )
    deals = KeyedTable(run.table(LIVE_DEALS), keep_latest)
    versions = read_stream(run, schemas.DEALS_STAGING, LIVE_DEALS.name).selectExpr(
        "*", "1 AS versions_seen"
    )
    process_available_batches(run, LIVE_DEALS.name, versions, deals.upsert)
    return deals.read().select(*schemas.DEAL_SCHEMA, "versions_seen")


def stream_lead_deal_match(
    spark: SparkSession, data_dir: str, max_days: int = 30, **options
) -> DataFrame:
    """Emit each deal created within ``max_days`` after its lead exactly once, regardless of arrival order.

    A stream-stream join would put all deals of one lead in a single state partition. Instead, both sides
    are stored in a table and each batch is joined only to the months it can match. The join key includes a
    time bucket of ``max_days``, and adaptive query execution handles skew from leads with many deals.
    """
    run = Run(spark, data_dir, **options)
    observations = run.table(OBSERVATIONS)
    matches = run.table(MATCHES)
    leads, deals = (
        read_stream(run, spec, OBSERVATIONS.name)
        for spec in (schemas.LEADS_STAGING, schemas.DEALS_STAGING)
    )
    leads = leads.selectExpr("project_id", "id", "bigint(NULL)", "date_create")
    deals = deals.filter(all_not_null("id")).select(
        "project_id", "lead_id", "id", "date_create"
    )
    leads_and_deals = (
        leads.union(deals)
        .toDF(*_OBSERVATION_SCHEMA)
        .filter(all_not_null("project_id", "lead_id", "created"))
    )
    time_bucket = f"floor(unix_date({to_date('created')}) / {max(max_days, 1)})"

    def match_deals_to_leads(deal_side: DataFrame, lead_side: DataFrame) -> DataFrame:
        bucketed_leads = lead_side.filter("deal_id IS NULL").selectExpr(
            "project_id",
            "lead_id",
            "created AS lead_created",
            f"explode(array({time_bucket}, {time_bucket} + 1)) AS period",
        )
        return (
            deal_side.filter(all_not_null("deal_id"))
            .selectExpr("*", f"{time_bucket} AS period")
            .join(bucketed_leads, ["project_id", "lead_id", "period"])
            .filter(
                f"created BETWEEN lead_created AND lead_created + INTERVAL {24 * max_days} HOURS"
            )
            .selectExpr(
                "*",
                "created AS deal_created",
                f"{seconds_between('lead_created', 'created')} AS wait_seconds",
            )
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        new_rows = append_new_rows(observations, batch, "created", label)
        days = new_rows.selectExpr(f"{to_date('created')} AS day").distinct()
        candidate_days = days.selectExpr(
            f"explode(sequence(day - {max_days}, day + {max_days})) AS day"
        )
        existing_rows = observations.written_before(label).filter(
            month_partition_filter(candidate_days, month_key("day"))
        )
        matches.append(
            match_deals_to_leads(new_rows, existing_rows.union(new_rows)).union(
                match_deals_to_leads(existing_rows, new_rows)
            ),
            label,
        )

    process_available_batches(run, OBSERVATIONS.name, leads_and_deals, process_batch)
    return matches.read()
