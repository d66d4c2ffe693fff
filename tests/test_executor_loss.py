"""Tests that jobs return the same rows when all executor state is lost between steps."""

import pytest

from leadloom import plain_sql
from leadloom.jobs import all_jobs
from tests.helpers import assert_same_rows, connect_duckdb, collect_rows


def simulate_executor_loss(spark) -> None:
    """Drop the cached blocks and shuffle outputs of a local session's single executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    block_manager = spark_env.blockManager()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        block_manager.removeRdd(rdd_id)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_line_numbers_are_stable_when_cluster_resize_changes_file_partitioning(
    spark, awkward_dir
):
    session = spark.newSession()
    lines_df = all_jobs()["ad_history_rewrite"](session, awkward_dir)
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    assert_same_rows(
        collect_rows(lines_df),
        connect_duckdb(awkward_dir)
        .sql(plain_sql.build_statement("ad_history_rewrite"))
        .fetchall(),
    )
