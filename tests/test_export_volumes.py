"""Tests for export shuffle and write volumes. All rows are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from leadloom import schemas
from leadloom.plans.crm_export import get_latest_export_path, export_tables, read_export
from leadloom.plans.crm_run import crm_configured_run, crm_export_manifest
from leadloom.run import Run
from tests.helpers import (
    append_input_file,
    page,
    project,
    collect_rows,
    measure_shuffle_bytes,
    write_inputs,
)

DEAL_COUNT = 6000


@pytest.fixture
def inputs(tmp_path):
    timestamps = dict.fromkeys(["date_modify", "insert_date"], datetime(2023, 6, 1))
    staged = [
        timestamps | {"project_id": "12"[n % 2], "id": n, "ingest_seq": n}
        for n in range(DEAL_COUNT)
    ]
    for batch in (staged[:1000], staged[1000:]):
        append_input_file(tmp_path / "inputs", "deals_staging", batch)
    write_inputs(tmp_path / "inputs", crm_accounts=[project("1"), project("2")])
    return tmp_path / "inputs"


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame passed to a DataFrameWriter."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    return written_dfs


def test_large_table_is_fully_exported_without_being_shuffled(
    sparing_spark, inputs, written
):
    run = Run(sparing_spark, inputs)
    path = export_tables(
        run, {"deals": run.read(schemas.DEALS_STAGING).select(*schemas.DEAL_SCHEMA)}
    )
    assert measure_shuffle_bytes(written[-1]) < DEAL_COUNT
    exported = collect_rows(
        read_export(sparing_spark, path, "deals", schemas.DEAL_SCHEMA), "id", "folder"
    )
    assert exported == [(n, f"export/Project {n % 2 + 1}") for n in range(DEAL_COUNT)]


def test_first_export_manifest_shuffles_little_more_than_ids(spark, inputs, written):
    manifest_df = crm_export_manifest(spark, inputs, days_before=()).filter(
        "table_name = 'fact_deals'"
    )
    counts = collect_rows(
        manifest_df, "previous_rows", "row_count", "rows_added", "rows_removed"
    )
    assert counts == [(0, DEAL_COUNT // 2, DEAL_COUNT // 2, 0)] * 2
    (entry_df,) = (df for df in written if "export_no" in df.columns)
    assert measure_shuffle_bytes(entry_df) < 20 * DEAL_COUNT


def test_export_is_rewritten_only_when_stale(spark, inputs, tmp_path):
    def run_export(day: int, expected_count: int) -> Path:
        options = {"output": tmp_path / "store", "run_time": datetime(2023, 7, day)}
        assert collect_rows(
            crm_configured_run(spark, inputs, ["fact_deals"], **options),
            "sum(row_count)",
        ) == [(expected_count,)]
        return Path(get_latest_export_path(Run(spark, inputs, **options)))

    first_path = run_export(1, DEAL_COUNT)
    assert run_export(2, DEAL_COUNT) == first_path
    next(first_path.rglob("*.csv")).unlink()
    assert run_export(3, DEAL_COUNT) != first_path
    write_inputs(inputs, crm_accounts=[project("1")])
    run_export(4, DEAL_COUNT // 2)
    append_input_file(
        inputs,
        "crm_pages",
        [
            page(
                1,
                {"result": [{"ID": DEAL_COUNT, "DATE_MODIFY": "2023-07-04T00:00:00"}]},
            )
        ],
    )
    run_export(5, DEAL_COUNT // 2 + 1)
