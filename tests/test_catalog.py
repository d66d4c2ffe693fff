"""Tests for querying tables by name through the catalog. All inputs are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from leadloom import cli, schemas
from leadloom.catalog import CORE_NAMES, register_store
from leadloom.plans.ad_star import social_star_build
from leadloom.plans.crm_export import EXPORTS_DIR
from leadloom.plans.crm_tables import deals_rebuild
from leadloom.plans.warehouse import warehouse_run
from tests.helpers import (
    AD_ACCOUNT,
    SimulatedCrash,
    make_ad_page,
    append_input_file,
    page,
    project,
    collect_rows,
    crash_at_commit,
    write_inputs,
)

ACCOUNT = AD_ACCOUNT | {"project_name": "007"}


def append_daily_ad_page(inputs: Path, day: int) -> None:
    append_input_file(
        inputs,
        "crm_pages",
        [page(day, {"result": [{"ID": 1, "DATE_MODIFY": f"2023-06-{day}T00:00:00"}]})],
    )
    append_input_file(
        inputs,
        "ad_pages",
        [
            make_ad_page(
                day,
                {"data": [{"ad_id": day, "date_start": f"2023-06-{day}"}]},
                **ACCOUNT,
            )
        ],
    )


def test_reader_session_sees_latest_completed_run_without_refresh(
    spark, tmp_path, monkeypatch
):
    def query_visible_days() -> list:
        date_columns = dict.fromkeys(["fact_deals", "fact_deals_tmp"], "date_modify")
        date_columns |= dict.fromkeys(["ad_history", "fact_marketing"], "date")
        return [
            [
                day
                for (day,) in collect_rows(
                    reader_session.sql(f"SELECT day({date_columns[name]}) FROM {name}")
                )
            ]
            for name in date_columns
        ]

    inputs, store, reader_session = (
        tmp_path / "inputs",
        tmp_path / "the store",
        spark.newSession(),
    )
    write_inputs(
        inputs,
        crm_accounts=[project("1")],
        ad_accounts=[ACCOUNT | {"source_name": "social"}],
        deals_staging=[
            {"project_id": "1", "id": 1, "date_modify": datetime(2023, 5, 5)}
        ],
        ad_history=[ACCOUNT | {"ingest_seq": 1, "ad_id": 5, "date": date(2023, 5, 5)}],
    )
    assert register_store(reader_session, store, "agency") == sorted(CORE_NAMES)
    assert all(reader_session.table(name).isEmpty() for name in CORE_NAMES)
    initial_dtypes = {name: reader_session.table(name).dtypes for name in CORE_NAMES}
    assert initial_dtypes["fact_leads"] == [
        (name, dtype.lower()) for name, dtype in schemas.LEAD_SCHEMA.items()
    ]

    append_daily_ad_page(inputs, 10)
    warehouse_run(spark, inputs, output=store, run_time=datetime(2023, 6, 11))
    assert query_visible_days() == [[10], [5, 10], [5, 10], [5, 10]]
    append_daily_ad_page(inputs, 20)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, EXPORTS_DIR)
        warehouse_run(spark, inputs, output=store, run_time=datetime(2023, 6, 21))
    assert query_visible_days() == [[10], [5, 10], [5, 10], [5, 10]]
    warehouse_run(spark, inputs, output=store, run_time=datetime(2023, 6, 21))

    for superseded_file in store.glob("fact_deals/commit=00000001*/*.parquet"):
        superseded_file.write_text("spoilt for the test, since no query may open it")
    assert query_visible_days() == [[20], [5, 10, 20], [5, 20], [5, 20]]
    assert {
        name: reader_session.table(name).dtypes for name in CORE_NAMES
    } == initial_dtypes
    dimension_rows = collect_rows(reader_session.table("dim_ad"))
    assert dimension_rows == [
        (0, 5, None, None, "007", 1, "social"),
        (1, 20, None, None, "007", 1, "social"),
    ]
    social_star_build(spark, inputs, "csv", output=store)
    assert collect_rows(reader_session.table("dim_ad")) == dimension_rows

    files_before = sorted(store.rglob("part-*"))
    register_store(reader_session := spark.newSession(), store, "opened_later")
    assert query_visible_days() == [[20], [5, 10, 20], [5, 20], [5, 20]]
    assert sorted(store.rglob("part-*")) == files_before
    with pytest.raises(ValueError, match="in use"):
        register_store(reader_session, tmp_path / "another", "agency")


def test_cli_queries_staging_table_seeded_from_csv(spark, tmp_path, capsys):
    row = dict.fromkeys(reversed(schemas.DEALS_STAGING.columns), "") | {
        "id": "4711",
        "project_id": "007",
    }
    (tmp_path / "deals_staging.csv").write_text(
        f"{','.join(row)}\n{','.join(row.values())}\n"
    )
    deals_rebuild(spark, tmp_path, output=tmp_path / "store")
    query = "SELECT concat(project_id, '/', id + 1) FROM fact_deals_tmp"
    cli.main(["sql", "--output", str(tmp_path / "store"), "--query", query])
    assert "007/4712" in capsys.readouterr().out
