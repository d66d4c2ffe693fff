"""Consistency and referential integrity checks for the CRM staging tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed
from leadloom.functions.sql import all_not_null, literal, aliased_columns
from leadloom.functions.times import to_date, seconds_between
from leadloom.operators.groups import (
    RegularGroups,
    apply_by_group,
    previous,
    running_max,
)
from leadloom.operators.joins import null_safe_join
from leadloom.operators.moves import get_latest_transitions, filter_valid_events
from leadloom.operators.versions import ENTITY_KEY, holding_both_maxima, latest_versions
from leadloom.run import Run

# Relation name -> (referencing table, foreign key as a string expression, referenced table).
_FOREIGN_KEYS = {
    "deal_lead": (schemas.DEALS_STAGING, "string(lead_id)", schemas.LEADS_STAGING),
    "event_deal": (schemas.DEAL_EVENTS_STAGING, "owner_id", schemas.DEALS_STAGING),
    "task_deal": (
        schemas.TASKS_STAGING,
        "IF(startswith(ufcrmtask, 'D_'), substr(ufcrmtask, 3), NULL)",
        schemas.DEALS_STAGING,
    ),
    "task_lead": (
        schemas.TASKS_STAGING,
        "IF(startswith(ufcrmtask, 'L_'), substr(ufcrmtask, 3), NULL)",
        schemas.LEADS_STAGING,
    ),
    "history_task": (schemas.TASK_HISTORY, "string(task_id)", schemas.TASKS_STAGING),
}


def _union_deals_and_leads(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    deals = build_df(feeds.DEALS)
    leads = build_df(feeds.LEADS)
    return deals.selectExpr("'deal' AS entity", "*").union(
        leads.selectExpr("'lead'", "*")
    )


def version_rule_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag deal and lead ids ``lost``, ``displaced`` or ``doubled`` by deduplicating on max change and load time."""
    run = Run(spark, data_dir, **options)
    verdict_expr = """CASE
        WHEN survivors IS NULL THEN 'lost'
        WHEN surviving_projects < projects THEN 'displaced'
        WHEN survivors > projects THEN 'doubled'
        ELSE 'ok' END"""

    def audit_feed(feed: Feed) -> DataFrame:
        staging = run.read(feed.table)
        id_stats = (
            staging.filter(all_not_null("id"))
            .groupBy("id")
            .agg(
                *aliased_columns(
                    newest_change="max(date_modify)",
                    newest_load="max(insert_date)",
                    projects="count(DISTINCT project_id)",
                )
            )
        )
        retained_counts = (
            holding_both_maxima(staging, feed.final.columns)
            .groupBy("id")
            .agg(
                *aliased_columns(
                    survivors="count(*)",
                    surviving_projects="count(DISTINCT project_id)",
                )
            )
        )
        return id_stats.join(retained_counts, "id", "left").selectExpr(
            *id_stats.columns,
            "coalesce(survivors, 0) AS surviving_rows",
            f"{verdict_expr} AS verdict",
        )

    return _union_deals_and_leads(audit_feed)


def crm_reference_check(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List foreign keys in staged deals, events, tasks and task changes that have no match in the same project."""
    run = Run(spark, data_dir, **options)
    reference_dfs = (
        run.read(source).selectExpr(
            f"{literal(relation)} AS relation",
            f"{literal(target.name)} AS target",
            "project_id",
            f"{foreign_key} AS id",
        )
        for relation, (source, foreign_key, target) in _FOREIGN_KEYS.items()
    )
    target_dfs = (
        run.read(target).selectExpr(
            f"{literal(target.name)} AS target", "project_id", "string(id) AS id"
        )
        for target in (
            schemas.DEALS_STAGING,
            schemas.LEADS_STAGING,
            schemas.TASKS_STAGING,
        )
    )
    existing_keys = (
        reduce(DataFrame.union, target_dfs).filter(all_not_null("id")).distinct()
    )
    orphaned_keys = (
        reduce(DataFrame.union, reference_dfs)
        .filter(all_not_null("id"))
        .groupBy("relation", *existing_keys.columns)
        .agg(*aliased_columns(referring_rows="count(*)"))
        .join(existing_keys, existing_keys.columns, "left_anti")
    )
    ids_in_any_project = existing_keys.selectExpr(
        "target", "id", "true AS is_known"
    ).distinct()
    return null_safe_join(
        orphaned_keys, ids_in_any_project, ["target", "id"], "left"
    ).selectExpr(
        "relation",
        "project_id",
        "id AS missing_id",
        "referring_rows",
        "is_known <=> true AS in_other_project",
    )


def stage_reconciliation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Reconcile each deal's current stage with its latest stage event, and report which one is stale."""
    run = Run(spark, data_dir, **options)
    deals = latest_versions(
        run.read(schemas.DEALS_STAGING), ["stage_id", "date_modify"]
    ).selectExpr(
        "project_id",
        "string(id) AS deal_id",
        "stage_id AS current_stage",
        "date_modify",
        "true AS is_staged",
    )
    latest_transitions = get_latest_transitions(
        filter_valid_events(run.read(schemas.DEAL_EVENTS_STAGING))
    ).selectExpr(
        "project_id", "owner_id AS deal_id", "stage_id AS history_stage", "created_time"
    )
    verdict_expr = """CASE
        WHEN is_staged IS NULL THEN 'no_deal'
        WHEN history_stage IS NULL THEN 'no_history'
        WHEN current_stage = history_stage THEN 'match'
        WHEN date_modify >= created_time THEN 'history_behind'
        ELSE 'deal_behind' END"""
    return deals.join(latest_transitions, ["project_id", "deal_id"], "full").selectExpr(
        "project_id",
        "deal_id",
        "current_stage",
        "history_stage",
        f"{verdict_expr} AS verdict",
    )


def staging_load_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count unusable, refetched and out-of-order deal and lead staging rows per project and load date."""
    run = Run(spark, data_dir, **options)
    staged = _union_deals_and_leads(
        lambda feed: run.read(feed.table).select(
            *ENTITY_KEY, "ingest_seq", "date_modify", "insert_date"
        )
    )
    is_usable = all_not_null("id", "date_modify")

    def add_window_columns(df: DataFrame, groups: RegularGroups) -> DataFrame:
        with_running_max = groups.scan(
            df, ["ingest_seq"], newest_so_far=running_max("date_modify")
        )
        return groups.scan(
            with_running_max,
            ["date_modify", "ingest_seq"],
            change_before=previous("date_modify"),
        )

    return (
        apply_by_group(
            staged.filter(is_usable), ["entity", *ENTITY_KEY], add_window_columns
        )
        .unionByName(staged.filter(f"NOT ({is_usable})"), allowMissingColumns=True)
        .groupBy(
            "entity", "project_id", *aliased_columns(load_date=to_date("insert_date"))
        )
        .agg(
            *aliased_columns(
                staged_rows="count(*)",
                unusable_rows=f"count_if(NOT ({is_usable}))",
                refetched_rows="count_if(change_before = date_modify)",
                out_of_order_rows="count_if(newest_so_far > date_modify)",
                max_lag_seconds=f"max({seconds_between('date_modify', 'insert_date')}) FILTER (WHERE {is_usable})",
            )
        )
    )
