"""Tests that each load ingests every page exactly once, regardless of how it arrives. All pages are synthetic."""

import shutil
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leadloom import feeds, schemas
from leadloom.plans.crm_loads import (
    custom_fields_load,
    deals_delta_load,
    leads_delta_load,
)
from leadloom.plans.crm_run import crm_configured_run
from leadloom.plans.offboarding import IncompleteOffboardingError, project_offboarding
from leadloom.plans.requests import fetch_manifest
from leadloom.run import Run
from leadloom.sinks.retention import VersionLeases
from leadloom.sources import crm_records
from leadloom.streaming.pages import stream_feed_health, stream_page_ingest
from tests.helpers import (
    SimulatedCrash,
    append_input_file,
    page,
    project,
    collect_rows,
    crash_at_commit,
    write_inputs,
)


def make_change_page(
    page_id: int, feed: str = "fact_deals", title: str = "ordinary", **overrides
) -> dict:
    """Build a page with one record whose ID is `page_id`. All records share a timestamp, so no watermark drops any."""
    record = {"ID": page_id, "DATE_MODIFY": "2023-06-29T00:00:00", "STAGE_ID": title}
    return page(page_id, {"result": [record]}, feed, **overrides)


@pytest.fixture
def inputs(tmp_path) -> Path:
    return Path(
        write_inputs(
            tmp_path / "inputs",
            crm_accounts=list(map(project, ["1", "7", "007"])),
            ad_accounts=[],
        )
    )


@pytest.fixture
def daily(spark, inputs, tmp_path):
    """Return a job runner that advances the run time by one day on each call."""
    run_times = (datetime(2023, 7, 1) + timedelta(offset) for offset in count())
    return lambda job, *args: job(
        spark, inputs, *args, output=tmp_path / "store", run_time=next(run_times)
    )


def ids(df) -> list[int]:
    return [record_id for (record_id,) in collect_rows(df, "bigint(id)")]


def test_run_without_new_input_skips_parsing_and_new_file_is_ingested_once(
    spark, inputs, daily, tmp_path, monkeypatch
):
    tables = ["fact_deals", "deals_custom_fields", "dim_status"]
    append_input_file(
        inputs,
        "crm_pages",
        [
            make_change_page(1),
            page(2, None, status=503),
            page(3, {"result": [{"ID": "x"}]}),
        ],
    )
    append_input_file(
        inputs, "dictionary_pages", [page(1, {"result": [{"ID": 1}, 7]}, "dim_status")]
    )
    first_summary = collect_rows(daily(crm_configured_run, tables))
    files_before = sorted((tmp_path / "store").glob("*/commit=*/*.parquet"))
    with monkeypatch.context() as patch:
        patch.setattr(crm_records, "open_pages", None)
        assert collect_rows(daily(crm_configured_run, tables)) == first_summary
    assert sorted((tmp_path / "store").glob("*/commit=*/*.parquet")) == files_before

    append_input_file(inputs, "crm_pages", [make_change_page(4)])
    (inputs / "crm_pages.parquet" / "part-0.parquet").unlink()
    row_counts = collect_rows(
        daily(crm_configured_run, tables).filter("project_id = '1'"),
        "table_name",
        "row_count",
    )
    assert row_counts == [
        ("deals_custom_fields", 2 * 4),
        ("dim_status", 1),
        ("fact_deals", 2),
    ]
    quarantined_rows = collect_rows(
        Run(spark, inputs, tmp_path / "store").read(schemas.QUARANTINE),
        "feed",
        "page_id",
    )
    assert quarantined_rows == [("dim_status", 1), ("fact_deals", 2), ("fact_deals", 3)]


def test_page_is_not_reingested_when_its_file_is_extended_or_copied(inputs, daily):
    pages = [make_change_page(5), make_change_page(6, "fact_leads")]
    write_inputs(inputs, crm_pages=pages)
    assert ids(daily(deals_delta_load)) == [5]
    write_inputs(
        inputs,
        crm_pages=[*pages, make_change_page(2), make_change_page(3, "fact_leads")],
    )
    assert ids(daily(deals_delta_load)) == [2, 5]
    assert ids(daily(leads_delta_load)) == [3, 6]

    (inputs / "crm_pages.parquet").unlink()
    append_input_file(
        inputs,
        "crm_pages",
        [*pages, make_change_page(2, title="another page with a used id")],
    )
    assert ids(daily(deals_delta_load)) == [2, 2, 5]
    append_input_file(inputs, "crm_pages", pages)
    assert ids(daily(custom_fields_load).filter("field = 'ID'")) == [2, 5, 6]


@pytest.mark.parametrize("just_after", [False, True])
def test_next_load_recovers_pages_from_crashed_load(
    inputs, daily, monkeypatch, just_after
):
    append_input_file(inputs, "crm_pages", [make_change_page(1)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, feeds.DEALS.table.name, just_after)
        daily(deals_delta_load)
    append_input_file(inputs, "crm_pages", [make_change_page(2)])
    assert ids(daily(deals_delta_load)) == [1, 2]


def find_files_containing(root: Path, text: str) -> list[Path]:
    """Return the data files under `root` that contain `text`, excluding handover exports."""
    files = [
        path
        for path in root.rglob("part-*")
        if "handover" not in str(path.relative_to(root))
    ]
    readers = {
        ".csv": Path.read_text,
        ".parquet": lambda path: str(pq.ParquetFile(path).read().to_pylist()),
    }
    return [path for path in files if text in readers[path.suffix](path)]


def test_offboarding_reports_unpurged_data_and_other_projects_load_exactly_once(
    spark, inputs, daily, tmp_path
):
    def make_pages(start_id: int) -> list[dict]:
        offboarded_page = make_change_page(
            start_id, title="confidential", project_id="7"
        )
        return [
            offboarded_page,
            offboarded_page | {"page_id": start_id + 1, "status": 500},
            make_change_page(start_id + 2, project_id="007"),
        ]

    store = tmp_path / "store"
    tables = ["fact_deals", "deals_custom_fields"]
    append_input_file(
        inputs, "crm_pages", [*make_pages(10), make_change_page(13, "fact_leads")]
    )
    daily(crm_configured_run, tables)
    assert ids(daily(stream_page_ingest)) == [10, 12, 13]
    append_input_file(inputs, "crm_pages", make_pages(20))
    leased_version = VersionLeases(Run(spark, inputs, store).folder("fact_deals")).hold(
        "analyst"
    )

    with pytest.raises(IncompleteOffboardingError) as exc_info:
        daily(project_offboarding, ["7"])
    assert find_files_containing(
        store, "confidential"
    ) and f"fact_deals/commit={leased_version:08d}" in str(exc_info.value)
    for folder in exc_info.value.folders:
        shutil.rmtree(folder)
    assert find_files_containing(store, "confidential") == []
    counts_df = daily(project_offboarding, ["7"]).filter("project = '7'")
    assert collect_rows(counts_df) == [
        ("crm_pages", "7", 4, 4, 0),
        ("deals_staging", "7", 1, 1, 0),
    ]
    exported_tables = {
        path.parents[1].name for path in store.glob("handover_*/*/commit=*/owner=7")
    }
    assert {
        "fact_deals",
        "deals_custom_fields_tmp",
        "quarantine",
        "live_fact_deals_tmp",
    } < exported_tables

    append_input_file(inputs, "crm_pages", make_pages(30))
    assert ids(daily(deals_delta_load)) == [12, 22, 32]
    assert ids(daily(leads_delta_load)) == [13]
    assert ids(daily(stream_page_ingest)) == [12, 13, 22, 32]
    assert set(collect_rows(daily(stream_feed_health), "feed", "attempts")) == {
        ("fact_deals", 3),
        ("fact_leads", 1),
    }
    assert collect_rows(
        Run(spark, inputs, store).read(schemas.CRM_PAGES), "page_id"
    ) == [(12,), (13,), (22,), (32,)]
    assert set(collect_rows(daily(fetch_manifest), "project_id")) == {("1",), ("007",)}
