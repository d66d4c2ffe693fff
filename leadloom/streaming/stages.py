"""Streaming jobs over staged deal stage events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.functions.sql import all_not_null, aliased_columns
from leadloom.functions.stages import LOST, WON, is_open
from leadloom.functions.times import to_date, seconds_between
from leadloom.operators.joins import broadcast_if_small, null_safe_join
from leadloom.operators.moves import DEAL_KEY, TRANSITION_ORDER, filter_valid_events
from leadloom.operators.versions import greatest_rows
from leadloom.run import Run
from leadloom.schemas import DATE, LONG, STAGE_EVENT_SCHEMA, TEXT, TIME, TableSpec, pick
from leadloom.session import cached
from leadloom.sinks.tables import KeyedTable
from leadloom.streaming.streams import (
    append_new_rows,
    monthly_table_spec,
    process_available_batches,
    month_partition_filter,
    month_key,
    read_stream,
    dedup_table_spec,
)

_COUNT_KEY = {"project_id": TEXT, "category_id": TEXT, "day": DATE}
_COUNT_CONDITIONS = {
    "events": "true",
    "created": "type_id = '1'",
    "won": f"stage_semantic_id = '{WON}'",
    "lost": f"stage_semantic_id = '{LOST}'",
}

LIVE_EVENTS = dedup_table_spec("live_stage_events", STAGE_EVENT_SCHEMA)
COUNTED_EVENTS = dedup_table_spec("counted_stage_events", STAGE_EVENT_SCHEMA)
STAGE_COUNTS = TableSpec(
    "live_stage_counts", _COUNT_KEY | dict.fromkeys(_COUNT_CONDITIONS, LONG)
)
_TRANSITION_SCHEMA = pick(
    STAGE_EVENT_SCHEMA | {"event_no": LONG}, *DEAL_KEY, *TRANSITION_ORDER
)
DEAL_ALERTS = monthly_table_spec(
    "deal_alerts", _TRANSITION_SCHEMA | {"is_stalled": "BOOLEAN"}
)
PROJECT_WATERMARKS = TableSpec("project_clocks", {"project_id": TEXT, "clock": TIME})


def stream_stage_history_dedup(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Deduplicate stage events on arrival and append them to the final table, avoiding a full rebuild."""
    run = Run(spark, data_dir, **options)
    events = run.table(LIVE_EVENTS)
    staged = read_stream(run, schemas.DEAL_EVENTS_STAGING, LIVE_EVENTS.name).select(
        *STAGE_EVENT_SCHEMA
    )
    process_available_batches(
        run,
        LIVE_EVENTS.name,
        staged,
        lambda batch, label: append_new_rows(events, batch, "created_time", label),
    )
    return events.read().select(*STAGE_EVENT_SCHEMA)


def stream_stage_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count created, won and lost deals per project, category and day, including late events but not duplicates."""
    run = Run(spark, data_dir, **options)
    sums = {name: f"sum({name})" for name in _COUNT_CONDITIONS}
    counts = KeyedTable(
        run.table(STAGE_COUNTS),
        lambda df: df.groupBy(*_COUNT_KEY).agg(*aliased_columns(**sums)),
    )
    flags = [
        f"IF({condition}, 1, 0) AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    ]

    def process_batch(batch: DataFrame, label: str) -> None:
        new_events = append_new_rows(
            run.table(COUNTED_EVENTS), batch, "created_time", label
        )
        counts.upsert(
            new_events.selectExpr(
                "project_id", "category_id", f"{to_date('created_time')} AS day", *flags
            ),
            label,
        )

    staged = read_stream(run, schemas.DEAL_EVENTS_STAGING, STAGE_COUNTS.name)
    process_available_batches(
        run,
        STAGE_COUNTS.name,
        staged.filter(all_not_null("created_time")).select(*STAGE_EVENT_SCHEMA),
        process_batch,
    )
    return counts.read()


def stream_stalled_deals(
    spark: SparkSession, data_dir: str, idle_days: int = 14, **options
) -> DataFrame:
    """Track open deals whose last stage transition is more than ``idle_days`` behind their project's watermark.

    The watermark is the project's latest event time, so a stopped feed raises no false alerts. Each batch
    writes only its own transitions and the stored ones that became stalled as the watermark advanced, and reads
    only their month partitions. A deal's latest transition determines its status, so a new one can clear an alert.
    """
    run = Run(spark, data_dir, **options)
    rank_columns = [*TRANSITION_ORDER, "is_stalled"]
    keep_latest = partial(
        greatest_rows,
        keys=DEAL_KEY,
        rank=rank_columns,
        columns=[*rank_columns, "month"],
    )
    alerts = KeyedTable(run.table(DEAL_ALERTS), keep_latest)
    watermarks = KeyedTable(
        run.table(PROJECT_WATERMARKS),
        lambda df: df.groupBy("project_id").agg(*aliased_columns(clock="max(clock)")),
    )
    idle_interval = f"INTERVAL {24 * idle_days} HOURS"

    def is_stalled(watermark: str) -> str:
        return f"({is_open()} AND created_time < {watermark} - {idle_interval})"

    def process_batch(batch: DataFrame, label: str) -> None:
        event_times = watermarks.table.read().selectExpr("*", "clock AS before")
        event_times = event_times.union(
            batch.selectExpr("project_id", "created_time", "NULL")
        )
        with cached(
            event_times.groupBy("project_id").agg(
                *aliased_columns(clock="max(clock)", before="max(before)")
            )
        ) as new_watermarks:
            first_month, last_month = (
                f"trunc({to_date(f'{watermark} - {idle_interval}')}, 'MM')"
                for watermark in ("before", "clock")
            )
            affected_months = new_watermarks.filter("clock > before").selectExpr(
                f"explode(sequence({first_month}, {last_month}, INTERVAL 1 MONTH))"
            )
            existing_rows = alerts.table.read().filter(
                month_partition_filter(affected_months, month_key("col"))
            )
            transitions = existing_rows.selectExpr(
                *_TRANSITION_SCHEMA, "false AS is_new"
            ).union(batch.selectExpr(*_TRANSITION_SCHEMA, "true"))
            updates = transitions.join(
                broadcast_if_small(new_watermarks), "project_id"
            ).filter(
                f"is_new OR ({is_stalled('clock')} AND NOT {is_stalled('before')})"
            )
            derived_columns = (
                f"{is_stalled('clock')} AS is_stalled",
                f"{month_key('created_time')} AS month",
            )
            alerts.upsert(
                updates.selectExpr(*_TRANSITION_SCHEMA, *derived_columns), label
            )
            watermarks.upsert(new_watermarks, label)

    process_available_batches(
        run,
        DEAL_ALERTS.name,
        filter_valid_events(
            read_stream(run, schemas.DEAL_EVENTS_STAGING, DEAL_ALERTS.name)
        ),
        process_batch,
    )
    return null_safe_join(
        alerts.read().filter("is_stalled"), watermarks.read(), ["project_id"]
    ).selectExpr(
        *DEAL_KEY,
        "stage_id",
        "created_time AS since",
        f"{seconds_between('created_time', 'clock')} AS idle_seconds",
    )
