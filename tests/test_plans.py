"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from leadloom import feeds, schemas
from leadloom.jobs import all_jobs
from leadloom.operators import joins
from leadloom.operators.groups import find_hot_groups
from leadloom.operators.versions import latest_versions
from leadloom.reports import ads, changes
from leadloom.run import Run
from leadloom.session import apply_defaults
from leadloom.sources.crm_records import crm_records
from leadloom.sources.pages import filter_well_formed
from leadloom.sources.registry import broadcast_if_small_registry
from tests.helpers import explain_plan


def test_filtered_records_parse_json_once_and_push_down_feed_predicate(
    spark, awkward_dir
):
    records_df = crm_records(
        Run(spark, awkward_dir).read(schemas.CRM_PAGES), feeds.DEALS
    )
    plan = explain_plan(
        filter_well_formed(records_df).filter("id > 0 AND date_modify IS NOT NULL")
    )
    assert plan.count("from_json(MapType") == 1
    assert "EqualTo(feed,fact_deals)" in plan
    assert "hashpartitioning" not in plan


def test_latest_versions_uses_column_pruning_and_partial_aggregation(
    spark, awkward_dir
):
    plan = explain_plan(
        latest_versions(
            Run(spark, awkward_dir).read(schemas.LEADS_STAGING), ["status_id"]
        )
    )
    assert "partial_max_by" in plan
    assert "comments" not in plan


@pytest.mark.parametrize(
    "job",
    [
        ads.campaign_daily_performance,
        ads.ad_spend_anomalies,
        changes.ad_name_history,
        changes.lead_field_changes,
    ],
)
def test_deduplication_aggregation_and_windows_share_one_shuffle(
    spark, awkward_dir, job
):
    assert (
        len(re.findall(r"\(\d+\) Exchange", explain_plan(job(spark, awkward_dir)))) == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "deals_delta_load",
        "deals_rebuild",
        "search_history_refresh",
        "social_star_build",
    ],
)
def test_write_plans_avoid_cartesian_products_nested_loops_and_python_udfs(
    spark, awkward_dir, monkeypatch, name
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df) -> None:
        plans.append(explain_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    all_jobs()[name](spark, awkward_dir)
    assert plans
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", "".join(plans))


def test_sampling_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(3_000_000).selectExpr("IF(id % 3 = 0, NULL, id % 40) AS key")
    assert find_hot_groups(df, ["key"]) == [
        spark.sql("SELECT xxhash64(bigint(NULL))").first()[0]
    ]


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark):
    session = spark.newSession()
    apply_defaults(session)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(300_000).selectExpr(
        "xxhash64(id) AS payload", "IF(id % 3 = 0, 0, id % 1000) AS key"
    )
    joined_df = joins.null_safe_join(df, df.groupBy("key").count(), ["key"]).selectExpr(
        "max(payload)", "sum(count)"
    )
    joined_df.collect()
    assert "skew=true" in explain_plan(joined_df)


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    def has_broadcast_hint(num_rows: int) -> bool:
        df = spark.range(num_rows)
        return joins.broadcast_if_small(df) is not df

    assert has_broadcast_hint(joins.MAX_BROADCAST_ROWS)
    assert not has_broadcast_hint(joins.MAX_BROADCAST_ROWS + 1)


def test_broadcast_hint_is_applied_only_for_small_registry(spark, awkward_dir):
    df = spark.range(1)
    assert (
        broadcast_if_small_registry(
            df, Run(spark, awkward_dir).read(schemas.CRM_ACCOUNTS)
        )
        is not df
    )
    assert broadcast_if_small_registry(df, spark.range(10**6)) is df
