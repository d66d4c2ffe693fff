import threading
from functools import partial

from leadloom.session import LoopState, run_concurrently
from tests.helpers import collect_rows


def test_concurrent_steps_inherit_local_properties_but_do_not_share_them(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2)

    def run_step(name: str) -> tuple:
        sc.setLocalProperty("step", name)
        barrier.wait(60)
        return sc.getLocalProperty("caller"), sc.getLocalProperty("step")

    sc.setLocalProperty("caller", "test")
    try:
        assert run_concurrently(
            spark, partial(run_step, "a"), partial(run_step, "b")
        ) == [("test", "a"), ("test", "b")]
    finally:
        sc.setLocalProperty("caller", None)


def test_partitioned_scratch_table_writes_one_directory_per_value(spark):
    numbers_df = spark.range(6).selectExpr("id", "id % 3 AS step")
    with LoopState() as state:
        partition_df = state.save(numbers_df, partition_by=["step"]).filter("step = 1")
        assert collect_rows(
            partition_df, "id", "input_file_name() LIKE '%/step=1/%'"
        ) == [(1, True), (4, True)]
        empty_df = state.save(numbers_df.filter("false"), partition_by=["step"])
        assert empty_df.dtypes == numbers_df.dtypes and empty_df.isEmpty()
