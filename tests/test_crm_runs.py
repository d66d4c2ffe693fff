"""Tests for the state that CRM jobs persist across multiple runs and after a crash."""

import random
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

import pytest

from leadloom import feeds, plain_sql, schemas
from leadloom.plans.crm_export import EXPORTS_DIR, project_csv_export
from leadloom.plans.crm_loads import deals_delta_load, task_history_load
from leadloom.plans.crm_resume import HELD_REQUESTS, load_requests
from leadloom.plans.crm_run import crm_full_run
from leadloom.plans.crm_tables import deals_rebuild, deals_upsert, staging_compaction
from leadloom.plans.dictionaries import (
    enum_dimensions_refresh,
    status_dictionary_refresh,
)
from leadloom.run import Run
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    connect_duckdb,
    page,
    project,
    collect_rows,
    crash_at_commit,
    write_inputs,
)

NEXT_DAY = datetime(2023, 7, 1, 18)


def deal(deal_id: object, day: int, hour: int = 0, **fields) -> dict:
    return {
        "ID": deal_id,
        "DATE_MODIFY": f"2023-06-{day:02d}T{hour:02d}:00:00+03:00",
    } | fields


def test_full_run_recovers_from_crash_at_each_step(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = data_root / "sf0.001"
    for folder in (feeds.DEALS.table.name, feeds.DEALS.final.name, EXPORTS_DIR):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_at_commit(patch, folder)
            crm_full_run(spark, data_dir, output=tmp_path)
    expected = (
        connect_duckdb(data_dir)
        .sql(plain_sql.build_statement("crm_full_run"))
        .fetchall()
    )
    assert_same_rows(
        collect_rows(crm_full_run(spark, data_dir, output=tmp_path)), expected
    )
    quarantined = collect_rows(
        Run(spark, data_dir, tmp_path).read(schemas.QUARANTINE),
        "feed",
        "page_id",
        "position",
    )
    assert len(quarantined) == len(set(quarantined)) > 0


def test_delta_load_resumes_from_watermark_and_preserves_existing_files(
    spark, tmp_path
):
    pages = [
        page(
            1,
            {"result": [deal(1, 10), deal(2, 20), deal("x", 20), deal(3, 30, hour=16)]},
        ),
        page(2, None, status=503),
    ]
    inputs = write_inputs(
        tmp_path / "inputs", crm_accounts=[project("1")], crm_pages=pages
    )
    deals_delta_load(spark, inputs, output=tmp_path)
    original_files = {
        path: path.read_bytes()
        for path in (tmp_path / feeds.DEALS.table.name).rglob("*.parquet")
    }
    deals_delta_load(spark, inputs, output=tmp_path)
    run = Run(spark, inputs, tmp_path)
    assert collect_rows(run.read(schemas.QUARANTINE), "page_id", "reason") == [
        (1, "bad_value"),
        (2, "http_status"),
    ]

    write_inputs(Path(inputs), crm_pages=[*pages, pages[0] | {"page_id": 3}])
    deals_delta_load(spark, inputs, output=tmp_path, run_time=NEXT_DAY)
    assert [
        deal_id
        for _, deal_id in collect_rows(
            run.read(schemas.DEALS_STAGING), "ingest_seq", "id"
        )
    ] == [1, 2, 2, 3]
    assert original_files and all(
        path.read_bytes() == content for path, content in original_files.items()
    )
    assert collect_rows(deals_rebuild(spark, inputs, output=tmp_path), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_daily_incremental_loads_match_single_full_load(spark, tmp_path):
    rng = random.Random(7)
    versions = [
        deal(rng.randrange(20), day, hour, STAGE_ID=rng.choice("abc"))
        for day in (1, 2, 3)
        for hour in range(24)
    ]
    pages = [
        page(n, {"result": [version]}, project_id=rng.choice("12"))
        for n, version in enumerate(versions)
    ]
    inputs = write_inputs(
        tmp_path / "inputs", crm_accounts=[project("1"), project("2")]
    )

    def load_and_rebuild(output: str, *days: int) -> list[tuple]:
        for day in days:
            write_inputs(
                Path(inputs),
                crm_pages=[
                    row | {"page_id": 100 * day + row["page_id"]} for row in pages
                ],
            )
            deals_delta_load(
                spark,
                inputs,
                output=tmp_path / output,
                run_time=datetime(2023, 6, day, 18),
            )
        return collect_rows(
            deals_rebuild(
                spark, inputs, "both_maxima_per_project", output=tmp_path / output
            )
        )

    assert load_and_rebuild("daily", 1, 2, 4) == load_and_rebuild("once", 4) != []


def test_dictionary_is_replaced_only_by_complete_fetch_even_if_empty(spark, tmp_path):
    def refresh(run_time: datetime, **bodies: dict) -> list[tuple]:
        pages = [
            page(n, body, "dim_status", project_id=name)
            for n, (name, body) in enumerate(bodies.items())
        ]
        inputs = write_inputs(
            tmp_path / f"{run_time:%d}",
            crm_accounts=list(map(project, "abcd")),
            dictionary_pages=pages,
        )
        return collect_rows(
            status_dictionary_refresh(
                spark, inputs, output=tmp_path, run_time=run_time
            ),
            "project_id",
            "name",
        )

    old = {"result": [{"NAME": "old"}]}
    new = {"result": [{"NAME": "new"}]}
    refresh(datetime(2023, 6, 30), a=old, b=old, c=old, d=old)
    assert refresh(NEXT_DAY, a=new, b={"result": []}, c=new | {"next": 50}) == [
        ("a", "new"),
        ("c", "old"),
        ("d", "old"),
    ]


def test_enum_refresh_preserves_other_dimensions(spark, tmp_path):
    metadata = {
        "UF_A": {"items": [{"ID": 1, "VALUE": "Red"}]},
        "UF_B": {"items": [{"ID": 2}]},
        "UF_C": {},
    }
    pages = [page(1, {"result": metadata}, "dim_custom_fields")]
    inputs = write_inputs(
        tmp_path / "inputs", crm_accounts=[project("1")], dictionary_pages=pages
    )
    enum_dimensions_refresh(
        spark, inputs, {"colour": ["UF_A", "UF_A"], "size": ["UF_B"]}, output=tmp_path
    )
    dimensions_df = enum_dimensions_refresh(
        spark, inputs, {"size": ["UF_C", "UF_D"]}, output=tmp_path
    )
    assert collect_rows(dimensions_df) == [("1", "colour", "UF_A", "1", "Red")]


def test_requests_after_gap_are_held_until_it_is_filled_and_load_exactly_once(
    spark, tmp_path, monkeypatch
):
    def make_slice_page(day: int, page_id: int, **overrides) -> dict:
        bounds = {
            "slice_start": datetime(2023, 6, day),
            "slice_end": datetime(2023, 6, day + 1),
        }
        return page(
            page_id, {"result": [deal(day, day)]}, request_id=day, **bounds, **overrides
        )

    pages = [
        make_slice_page(1, 1),
        make_slice_page(2, 2, status=500),
        make_slice_page(3, 3),
    ]
    run = Run(
        spark,
        write_inputs(tmp_path / "first", crm_accounts=[project("1")], crm_pages=pages),
        tmp_path,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, feeds.DEALS.table.name)
        load_requests(run)
    assert collect_rows(run.read(HELD_REQUESTS), "request_id") == [(2,), (3,)]

    inputs = write_inputs(
        tmp_path / "second",
        crm_accounts=[project("1")],
        crm_pages=[*pages, make_slice_page(2, 4)],
    )
    next_run = Run(spark, inputs, tmp_path, NEXT_DAY)
    load_requests(next_run)
    assert collect_rows(next_run.read(schemas.DEALS_STAGING), "id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert next_run.read(HELD_REQUESTS).isEmpty()


def test_compaction_preserves_rebuild_output_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    before = collect_rows(deals_rebuild(spark, awkward_dir, output=tmp_path))
    copy_counts = collect_rows(
        staging_compaction(spark, awkward_dir, output=tmp_path), "copies"
    )
    assert sum(count for (count,) in copy_counts) == 500 > len(copy_counts)
    assert collect_rows(deals_rebuild(spark, awkward_dir, output=tmp_path)) == before
    assert collect_rows(
        staging_compaction(spark, awkward_dir, output=tmp_path), "copies"
    ) == [(1,)] * len(copy_counts)


def test_deals_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = deals_upsert(spark, awkward_dir, output=tmp_path)
    second_df = deals_upsert(spark, awkward_dir, output=tmp_path, run_time=NEXT_DAY)
    assert collect_rows(second_df) == collect_rows(
        first_df, *schemas.DEAL_SCHEMA, "'kept'"
    )


def test_task_history_load_skips_existing_changes(spark, awkward_dir, tmp_path):
    row_counts = []
    for run_time in (datetime(2023, 6, 30), NEXT_DAY):
        task_history_load(spark, awkward_dir, output=tmp_path, run_time=run_time)
        row_counts.append(
            Run(spark, awkward_dir, tmp_path).read(schemas.TASK_HISTORY).count()
        )
    assert row_counts[0] == row_counts[1] > 200


def test_export_has_one_folder_per_project_and_no_stale_or_empty_files(spark, tmp_path):
    def run_export(input_name: str, accounts: list[dict]) -> set[str]:
        staged = [
            {
                "project_id": project_id,
                "id": n,
                "date_modify": NEXT_DAY,
                "insert_date": NEXT_DAY,
            }
            for n, project_id in enumerate("12")
        ]
        inputs = write_inputs(
            tmp_path / input_name,
            crm_accounts=accounts,
            deals_staging=staged,
            leads_staging=staged[:1],
        )
        project_csv_export(spark, inputs, output=tmp_path)
        root = Path(Run(spark, inputs, tmp_path).folder(EXPORTS_DIR).current()[0].path)
        return {
            unquote(str(path.parent.relative_to(root)))
            for path in root.glob("*/*/*.csv")
        }

    assert run_export(
        "first", [project("1", export_directory="../up"), project("2")]
    ) == {
        "table_name=fact_deals/folder=../up/Project 1",
        "table_name=fact_leads/folder=../up/Project 1",
        "table_name=fact_deals/folder=export/Project 2",
    }
    assert run_export("second", [project("2")]) == {
        "table_name=fact_deals/folder=export/Project 2"
    }
