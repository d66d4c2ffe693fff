import csv
import random
from datetime import date, datetime
from pathlib import Path

import pytest

from leadloom.functions.sql import aliased_columns
from leadloom.run import Run
from leadloom.schemas import BY_PROJECT, DATE, LONG, TEXT, TIME, TableSpec
from leadloom.session import (
    LoopState,
    scratch_scope,
    checkpoint_to_parquet,
    get_shared_dir,
)
from leadloom.sinks.files import read_csv, write_csv
from leadloom.sinks.folders import Location
from leadloom.sinks.tables import KeyedTable
from tests.helpers import SimulatedCrash, make_df, collect_rows, crash_at_commit

SPEC = TableSpec("numbers", {"project_id": TEXT, "n": LONG}, BY_PROJECT)


@pytest.fixture
def table(spark, tmp_path):
    return Run(spark, tmp_path, tmp_path / "a, b").table(SPEC)


@pytest.fixture
def numbers(spark):
    return lambda *rows: make_df(spark, SPEC.columns, rows)


def test_append_is_idempotent_per_label_and_preserves_string_ids(table, numbers):
    assert collect_rows(table.read()) == []
    table.append(numbers(("007", 1), ("", 2)), "first")
    table.append(numbers(("007", 9)), "first")
    table.append(numbers(), "empty")
    table.append(numbers(("7", 3)), "second")
    assert collect_rows(table.read()) == [("", 2), ("007", 1), ("7", 3)]
    assert collect_rows(table.written_by("second")) == [("7", 3)]
    assert collect_rows(table.written_before("first")) == []


def test_replace_can_read_from_its_target_table(table, numbers):
    table.append(numbers(("1", 1)), "load")
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("project_id", "n + 1 AS n"), "increment")
    table.append(numbers(("2", 5)), "later")
    assert collect_rows(table.read()) == [("1", 2), ("2", 5)]
    assert collect_rows(snapshot_df) == [("1", 1)]
    assert table.folder.superseded() == [table.folder.commits()[0].path]


def test_uncommitted_write_is_not_visible(table, numbers, monkeypatch):
    table.replace(numbers(("1", 1)), "old")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, SPEC.name)
        table.replace(numbers(("1", 2)), "new")
    assert collect_rows(table.read()) == [("1", 1)]
    table.replace(numbers(), "new")
    assert collect_rows(table.read()) == []


def test_replace_fails_on_concurrent_append_without_losing_rows(table, numbers):
    with pytest.raises(RuntimeError, match="another job"), table.folder.writing(
        "compaction"
    ):
        table.append(numbers(("1", 1)), "load")
    assert collect_rows(table.read()) == [("1", 1)]


def test_keyed_table_upsert_stays_idempotent_after_compaction(table, numbers):
    totals_table = KeyedTable(
        table,
        lambda df: df.groupBy("project_id").agg(*aliased_columns(n="sum(n)")),
        check_every=3,
    )
    for label in ["a", "b", "c", "a", "d"]:
        totals_table.upsert(numbers(("1", 1), ("1", 1)), label)
    assert collect_rows(totals_table.read()) == [("1", 8)]
    assert len(table.folder.current()) == 2


def test_csv_round_trips_special_characters_with_spark_and_python_readers(
    spark, tmp_path
):
    tokens = [*"\";,\\\n\r \t#'aЁ🚗\u2028\ufeff\0", "\r\n", "null"]
    rng = random.Random(0)
    texts = [
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(2000)),
        "x\n" * 20000,
    ]
    columns = {"first": TEXT, "n": LONG, "time": TIME, "last": TEXT, "folder": TEXT}
    rows = [
        (text, n, datetime(2023, 3, 12, 2, 30), text, "a/b")
        for n, text in enumerate([*texts, None])
    ]
    write_csv(make_df(spark, columns, rows), str(tmp_path), ["folder"], separator=";")

    assert (
        sorted(
            collect_rows(read_csv(spark, str(tmp_path), columns, ";")),
            key=lambda row: row[1],
        )
        == rows
    )
    records = []
    for path in Path(tmp_path).glob("*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, delimiter=";")
    assert {int(record["n"]): record["last"] for record in records} == dict(
        enumerate([*texts, ""])
    )
    assert {record["time"] for record in records} == {"2023-03-12T02:30:00"}


def test_month_partitions_are_overwritten_or_truncated_independently(spark, tmp_path):
    spec = TableSpec("days", {"day": DATE, "n": LONG}, by_month_of="day")
    table = Run(spark, tmp_path, tmp_path / "a, b").table(spec)
    april, may, june = (date(2023, month, 1) for month in (4, 5, 6))
    table.replace(
        make_df(spark, spec.columns, [(None, 0), (april, 1), (may, 2), (june, 3)]),
        "all",
    )
    assert collect_rows(table.read_parts([0, 202305, 202307])) == [(None, 0), (may, 2)]

    table.replace_parts(
        make_df(spark, spec.columns, [(june, 4)]), [202305, 202306], "some"
    )
    with pytest.raises(ValueError, match="month=202304"):
        table.replace_parts(
            make_df(spark, spec.columns, [(april, 5)]), [202306], "stray"
        )
    assert collect_rows(table.read()) == [(None, 0), (april, 1), (june, 4)]
    first_commit_path = table.folder.commits()[0].path
    assert table.folder.superseded() == [
        f"{first_commit_path}/month=202305",
        f"{first_commit_path}/month=202306",
    ]


def test_loop_state_keeps_only_last_successful_checkpoint(spark):
    shared_dir = Location(spark, get_shared_dir(spark))
    initial_names = set(shared_dir.names())
    df = spark.range(2)
    with LoopState() as state:
        for _ in range(3):
            df = state.save(df.selectExpr("id + 1 AS id"))
        (last_checkpoint,) = set(shared_dir.names()) - initial_names
        with pytest.raises(Exception, match="stopped"):
            state.save(df.filter("assert_true(id < 0, 'stopped') IS NULL"))
        assert collect_rows(df) == [(3,), (4,)]
    assert last_checkpoint not in shared_dir.names()


def test_scratch_scope_cleans_up_only_its_own_tables_on_failure(spark):
    def list_scratch_tables() -> set[str]:
        return {
            name
            for name in Location(spark, get_shared_dir(spark)).names()
            if name.startswith("scratch-")
        }

    outer_df = checkpoint_to_parquet(spark.range(2))
    outer_state = LoopState()
    initial_tables = list_scratch_tables()
    with pytest.raises(SimulatedCrash), scratch_scope():
        result_df = outer_state.save(
            checkpoint_to_parquet(outer_df).union(checkpoint_to_parquet(outer_df))
        )
        assert len(list_scratch_tables() - initial_tables) == 3
        raise SimulatedCrash
    assert len(list_scratch_tables() - initial_tables) == 1
    assert (
        collect_rows(checkpoint_to_parquet(result_df.union(outer_df)))
        == [(0,)] * 3 + [(1,)] * 3
    )
