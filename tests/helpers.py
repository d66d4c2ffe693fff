"""Test helpers for building inputs and comparing results."""

import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.sinks.folders import Location

INPUT_SPECS = {
    spec.starts_from: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec)
}

_ARROW_TYPES = {
    schemas.TEXT: pa.string(),
    schemas.INT: pa.int32(),
    schemas.LONG: pa.int64(),
    schemas.DATE: pa.date32(),
    schemas.TIME: pa.timestamp("us"),
    schemas.SPEND: pa.decimal128(19, 6),
    "DOUBLE": pa.float64(),
}


def make_arrow_table(columns: schemas.Schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def make_df(
    spark: SparkSession, columns: schemas.Schema | str, rows: list
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, given a schema or a DDL string such as ``id BIGINT, name STRING``."""
    if isinstance(columns, str):
        columns = dict(column.split() for column in columns.split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        make_arrow_table(columns, records), schemas.to_ddl(columns)
    )


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write input tables as Parquet from lists of dicts. Missing columns default to null."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_SPECS[name].columns, rows),
            folder / f"{name}.parquet",
        )
    return str(folder)


def append_input_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Add a Parquet part file to an input table's directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(INPUT_SPECS[name].columns, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def project(project_id: str, **cells) -> dict:
    return {"project_id": project_id, "project_name": f"Project {project_id}"} | cells


def page(page_id: int, body: object, feed: str = "fact_deals", **cells) -> dict:
    """Build a raw CRM page for project 1. The body is serialized as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "request_id": page_id,
        "project_id": "1",
        "page_start": 0,
        "fetched_at": datetime(2023, 6, 30),
        "status": 200,
    }
    return defaults | {"page_id": page_id, "feed": feed, "body": text} | cells


AD_ACCOUNT = {
    "project_name": "One",
    "platform": "social",
    "account_id": 1,
    "source_id": 1,
}


def make_ad_page(page_id: int, body: object, **cells) -> dict:
    """Build a raw ad page for ``AD_ACCOUNT`` whose request covers all of June 2023."""
    return (
        page(page_id, body)
        | AD_ACCOUNT
        | {"slice_start": date(2023, 6, 1), "slice_end": date(2023, 6, 30)}
        | cells
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame's plan and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return sum_shuffle_bytes(plan)


@contextmanager
def scans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the first path of every file scan planned within the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def list_executions() -> list:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    paths = []
    baseline_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        yield paths
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for execution in list_executions():
        if execution.executionId() > baseline_id:
            nodes = status_store.planGraph(execution.executionId()).allNodes()
            for index in range(nodes.size()):
                paths += re.findall(
                    r"^FileScan .*Location: \w+\(\d+ paths\)\[([^,\]]*)",
                    nodes.apply(index).desc(),
                )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may differ in their final digits."""

    def sort_key(row: tuple) -> tuple:
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ], repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    actual, expected = sort_rows(actual), sort_rows(expected)
    if len(actual) != len(expected) or not all(
        all(map(values_match, *pair)) for pair in zip(actual, expected)
    ):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}\nsurplus: {list(unexpected)[:4]}\nmissing: {list(missing)[:4]}"
        )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_at_commit(monkeypatch, folder_name: str, after_commit: bool = False) -> None:
    """Simulate a crash just before or after a commit. ``folder_name`` is a folder or a specific commit marker."""
    original_make_file = Location.make_file

    def make_file_or_crash(location: Location) -> None:
        should_crash = (
            folder_name if "_commits" in folder_name else f"/{folder_name}/_commits/"
        ) in location.path
        if after_commit or not should_crash:
            original_make_file(location)
        if should_crash:
            raise SimulatedCrash

    monkeypatch.setattr(Location, "make_file", make_file_or_crash)
