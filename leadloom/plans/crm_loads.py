"""Incremental loads that append landed CRM responses to staging.

Each load parses its pages once, quarantines malformed input and appends the rest in a single commit.
A rerun with the same run time performs only the unfinished steps. Each page is consumed once per
table, so a load with no new pages reads and writes nothing. Records newer than the load's cutoff
are dropped rather than buffered, because the next fetch requests them again.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed
from leadloom.functions import json
from leadloom.functions.sql import all_not_null, literal, is_in
from leadloom.operators.incremental import LoadOrder, compute_crm_watermarks
from leadloom.operators.joins import null_safe_join
from leadloom.operators.tasks import TASK_KEY, find_never_closed_tasks
from leadloom.plans.crm_tables import rebuild_final_table
from leadloom.run import Run
from leadloom.schemas import LONG, TEXT, TIME, TableSpec
from leadloom.session import cached, checkpoint, run_concurrently
from leadloom.sinks.tables import Table
from leadloom.sources.crm_records import (
    columns,
    crm_records,
    parse_task_change_records,
    unpivot_record,
)
from leadloom.sources.pages import Field, filter_well_formed
from leadloom.sources.registry import (
    broadcast_if_small_registry,
    enabled_feeds,
    filter_enabled_pages,
    join_registered_projects,
)

ATTRIBUTE_SCHEMA = {
    "feed": TEXT,
    "project_id": TEXT,
    "id": LONG,
    "field": TEXT,
    "value": TEXT,
    "date_modify": TIME,
    "domain": TEXT,
    "user_name": TEXT,
}
ATTRIBUTE_TABLES = {
    feeds.DEALS.name: TableSpec("deals_custom_fields_tmp", ATTRIBUTE_SCHEMA),
    feeds.LEADS.name: TableSpec("leads_custom_fields_tmp", ATTRIBUTE_SCHEMA),
}

# Project-level fields added to every record before it is unpivoted.
_ENRICHMENT_FIELDS = ("project_id", "domain", "user_name")


def read_landed_pages(run: Run, *selected_feeds: Feed) -> DataFrame:
    """Read the landed pages of the given feeds, for the projects that have them enabled."""
    return filter_enabled_pages(
        run.read(schemas.CRM_PAGES), run.read(schemas.CRM_ACCOUNTS), *selected_feeds
    )


def summarize_staged_changes(run: Run, delta_feeds: Sequence[Feed]) -> DataFrame:
    """Return the staged ``row_count`` and latest ``change_time`` per ``project_id`` and ``feed``."""
    return reduce(
        DataFrame.union,
        (_select_change_stats(run.summary(feed.table), feed) for feed in delta_feeds),
    )


def _select_change_stats(summary: DataFrame, feed: Feed) -> DataFrame:
    change_time_expr = f"{feed.change_time} AS change_time"
    return summary.selectExpr(
        "project_id", f"{literal(feed.name)} AS feed", "row_count", change_time_expr
    )


def get_load_label(run: Run, spec: TableSpec) -> str:
    return run.label(f"load-{spec.name}")


Transform = Callable[[DataFrame], DataFrame]


def _load_pending_pages(
    run: Run,
    feed: Feed,
    table: Table,
    parse: Transform,
    transform: Transform,
    quarantines: bool = True,
) -> Table:
    """Parse the feed's pending pages, quarantine malformed records, then transform and append the valid ones."""
    label = get_load_label(run, table.spec)
    if (
        not table.holds(label)
        and (pending := run.pages(schemas.CRM_PAGES).waiting_for(table)).arrivals
    ):
        with cached(
            parse(
                filter_enabled_pages(
                    pending.pages(), run.read(schemas.CRM_ACCOUNTS), feed
                )
            )
        ) as records:
            quarantine_tasks = (
                [partial(run.quarantine, records, label)] if quarantines else []
            )
            transformed_df, *_ = run_concurrently(
                run.spark,
                partial(transform, filter_well_formed(records)),
                *quarantine_tasks,
            )
            table.append(transformed_df, label, **pending.facts)
    return table


def load_delta(run: Run, feed: Feed) -> Table:
    """Append the records that changed between each project's watermark and the run's cutoff.

    Both bounds are inclusive, so the record at the watermark is staged again; rebuilds remove these duplicates.
    """
    accounts = run.read(schemas.CRM_ACCOUNTS)
    table = run.table(feed.table)

    def compute_watermarks() -> DataFrame:
        watermarks = compute_crm_watermarks(
            enabled_feeds(accounts, [feed]), _select_change_stats(table.summary(), feed)
        )
        return checkpoint(watermarks.select("project_id", "mark"))

    def transform(records: DataFrame) -> DataFrame:
        ordering_tasks = (
            [partial(LoadOrder, records)] if "ingest_seq" in feed.table.columns else []
        )
        watermarks, *load_orders = run_concurrently(
            run.spark, compute_watermarks, *ordering_tasks
        )
        for load_order in load_orders:
            records = load_order.after(table.summary(), records)
        changed_df = records.join(
            broadcast_if_small_registry(watermarks, accounts), "project_id"
        ).filter(f"{feed.change_time} BETWEEN mark AND {literal(run.cutoff)}")
        if feed == feeds.TASKS:
            changed_df = changed_df.selectExpr(
                "* EXCEPT (ufcrmtask)", "explode(ufcrmtask) AS ufcrmtask"
            )
        return run.stamped(changed_df).sortWithinPartitions(
            "project_id", feed.change_time, *feed.fields.keys() & {"id"}
        )

    return _load_pending_pages(
        run, feed, table, partial(crm_records, feed=feed), transform
    )


def load_task_changes(run: Run) -> Table:
    """Append the fetched changes of open tasks that are not yet in the stored history."""
    history_df = run.read(schemas.TASK_HISTORY)
    open_task_keys = find_never_closed_tasks(
        run.read(schemas.TASKS_STAGING), history_df
    ).select(*TASK_KEY)

    def parse(pages: DataFrame) -> DataFrame:
        return parse_task_change_records(
            null_safe_join(pages, open_task_keys, TASK_KEY, "left_semi")
        )

    def transform(records: DataFrame) -> DataFrame:
        change_columns = list(schemas.TASK_CHANGE_SCHEMA)
        return null_safe_join(
            records.select(*change_columns).distinct(),
            history_df.distinct(),
            change_columns,
            "left_anti",
        )

    return _load_pending_pages(
        run, feeds.TASK_CHANGES, run.table(schemas.TASK_HISTORY), parse, transform
    )


def load_attributes(run: Run, feed: Feed, quarantines: bool = True) -> Table:
    """Append one row per populated field of each deal or lead record, so new fields need no schema change.

    This load quarantines a subset of what the feed's delta load does, so ``quarantines`` can be disabled when both run.
    """
    accounts = run.read(schemas.CRM_ACCOUNTS)
    key_schema = schemas.pick(feed.fields, "id", "date_modify")
    parse = partial(
        crm_records, feed=feed, fields=columns(key_schema) | {"whole": Field("record")}
    )
    context_columns = schemas.omit(ATTRIBUTE_SCHEMA, "field", "value")

    def transform(records: DataFrame) -> DataFrame:
        enriched_df = join_registered_projects(
            records,
            accounts,
            "load_start",
            "url AS domain",
            "string(account_id) AS user_name",
        )
        eligible_df = enriched_df.filter(
            f"{all_not_null('id')} AND date_modify BETWEEN load_start AND {literal(run.cutoff)}"
        )
        value_expr = f"""CASE
            WHEN json_type = 'number' THEN {json.expand_scientific_notation("value")}
            WHEN json_type = 'string' AND {json.is_time_key("field")} THEN {json.truncate_iso_timestamp("value")}
            ELSE value END"""
        attributes_df = (
            unpivot_record(eligible_df.selectExpr(*context_columns, "whole AS record"))
            .filter(f"NOT is_overridden AND NOT {is_in('field', _ENRICHMENT_FIELDS)}")
            .filter(json.is_truthy("value", "json_type"))
            .selectExpr(*context_columns, "field", f"{value_expr} AS value")
        )
        enrichment_entries = ", ".join(
            f"{literal(name)}, {name}" for name in _ENRICHMENT_FIELDS
        )
        return attributes_df.union(
            eligible_df.selectExpr(
                *context_columns,
                f"explode(map({enrichment_entries})) AS (field, value)",
            ).filter("value != ''")
        )

    return _load_pending_pages(
        run, feed, run.table(ATTRIBUTE_TABLES[feed.name]), parse, transform, quarantines
    )


def deals_delta_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage the deal versions changed since each project's watermark, and return the staging table."""
    with Run(spark, data_dir, **options) as run:
        return load_delta(run, feeds.DEALS).read().drop("ingest_seq")


def leads_delta_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage the lead versions changed since each project's watermark, and return the staging table."""
    with Run(spark, data_dir, **options) as run:
        return load_delta(run, feeds.LEADS).read().drop("ingest_seq")


def stage_history_delta_load(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Stage the deal stage events created since each project's watermark, and return the staging table."""
    with Run(spark, data_dir, **options) as run:
        return load_delta(run, feeds.DEAL_EVENTS).read()


def lead_stage_history_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage the lead stage events, then rebuild and return their deduplicated final table."""
    with Run(spark, data_dir, **options) as run:
        load_delta(run, feeds.LEAD_EVENTS)
        return rebuild_final_table(run, feeds.LEAD_EVENTS).read()


def task_links_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage changed tasks, one row per link to a CRM entity, and return the staging table."""
    with Run(spark, data_dir, **options) as run:
        return load_delta(run, feeds.TASKS).read()


def task_history_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Merge the fetched changes of open tasks into the stored history, and return its distinct rows."""
    with Run(spark, data_dir, **options) as run:
        return load_task_changes(run).read().distinct()


def custom_fields_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load every populated field of raw deals and leads into two attribute tables, and return their union."""
    with Run(spark, data_dir, **options) as run:
        load_tasks = (
            partial(load_attributes, run, feed) for feed in (feeds.DEALS, feeds.LEADS)
        )
        deals_table, leads_table = run_concurrently(spark, *load_tasks)
        return deals_table.read().union(leads_table.read())
