"""Tests that jobs avoid redundant file scans without changing results. All data is synthetic."""

import random
from datetime import date, datetime, timedelta

import pytest

from leadloom.feeds import SOCIAL
from leadloom.operators.groups import MIN_HOT_ROWS_CONF
from leadloom.operators.star import build_ad_dimension
from leadloom.plans.ad_history import read_history_files, refresh_history
from leadloom.plans.crm_loads import deals_delta_load
from leadloom.plans.crm_run import crm_configured_run, read_manifest
from leadloom.plans.offboarding import project_offboarding
from leadloom.plans.warehouse import store_retention
from leadloom.run import Run
from leadloom.sinks.store import Store
from tests.helpers import (
    AD_ACCOUNT,
    sort_rows,
    page,
    project,
    collect_rows,
    scans,
    write_inputs,
)


@pytest.mark.parametrize("hot_rows", [2, 100_000])
def test_additional_retention_rounds_preserve_order_without_rescanning_ad_history(
    spark, tmp_path, hot_rows
):
    rng = random.Random(3)
    cutoffs = [date(2023, 6, 16) + timedelta(7 * n) for n in range(3)]
    choices = {
        "project_name": ["One", "Two"],
        "ad_id": [None, 1, 1, 1, 2, 3],
        "ad_name": [None, "a"],
        "date": [None, *(date(2023, 6, 14) + timedelta(n) for n in range(0, 20, 2))],
    }
    history_rows = [
        AD_ACCOUNT | {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(300)
    ]
    sequenced_rows = [row | {"ingest_seq": seq} for seq, row in enumerate(history_rows)]
    input_dir = write_inputs(
        tmp_path / "inputs", ad_history=(sequenced_rows + sequenced_rows[:20])[::-1]
    )
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_CONF, str(hot_rows))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def count_history_scans(rounds: int) -> int:
        readers = {
            f"reader_{round_no}": ("ad_history", round_no)
            for round_no in range(1, rounds)
        }
        with scans(session) as paths:
            store_retention(
                session,
                input_dir,
                rounds,
                readers=readers,
                output=tmp_path / str(rounds),
            )
        return sum(path.endswith("ad_history.parquet") for path in paths)

    assert count_history_scans(3) == count_history_scans(1) > 0
    for commit, cutoff in zip(
        Run(spark, input_dir, tmp_path / "3").folder("ad_history_csv").commits(),
        cutoffs,
    ):
        snapshot_rows = [
            tuple(map(row.get, choices))
            for row in history_rows
            if (row["date"] or cutoff) <= cutoff
        ]
        files = [
            dict.fromkeys(row for row in snapshot_rows if row[0] == name)
            for name in choices["project_name"]
        ]
        expected = [
            (row_no, *row)
            for file_rows in files
            for row_no, row in enumerate(file_rows, 1)
        ]
        assert collect_rows(
            read_history_files(spark, commit.path), "row_no", *choices
        ) == sort_rows(expected)


def test_retention_rounds_with_no_eligible_rows_publish_nothing(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, ad_history=[AD_ACCOUNT | {"date": date(2023, 7, 1)}]
    )
    assert (
        collect_rows(
            store_retention(spark, input_dir, rounds=2, run_time=datetime(2023, 6, 30))
        )
        == []
    )


@pytest.mark.parametrize("hot_rows", [2, 100_000])
def test_ad_dimension_scans_history_once(spark, tmp_path, hot_rows):
    ad_ids = [None, *range(30, 0, -1)]
    history_rows = [
        AD_ACCOUNT | {"ad_id": ad_id, "ad_name": name}
        for name in (None, "renamed")
        for ad_id in ad_ids
    ]
    history_rows += [
        AD_ACCOUNT | {"project_name": None, "ad_id": 1, "ad_name": "unowned"}
    ]
    sequenced_rows = [row | {"ingest_seq": seq} for seq, row in enumerate(history_rows)]
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_CONF, str(hot_rows))
    history_df = Run(
        session,
        write_inputs(tmp_path, ad_history=sequenced_rows[::-1] + sequenced_rows[:5]),
    ).read_ad_history()
    with scans(session) as paths:
        actual = collect_rows(
            build_ad_dimension(history_df),
            "project_name",
            "cons_ad_id",
            "ad_id",
            "ad_name",
        )
    assert actual == [
        (None, 0, 1, "unowned"),
        *(("One", key, ad_id, None) for key, ad_id in enumerate(ad_ids)),
    ]
    assert len(paths) == 1
    assert collect_rows(build_ad_dimension(history_df.filter("false"))) == []


@pytest.fixture
def crm_inputs(tmp_path) -> str:
    """Write CRM inputs with duplicate deals and null keys, and return the input directory.

    Project 2's deal is superseded by a newer deal with the same ID in project 1. Project 3 has no deals.
    """
    timestamps = dict.fromkeys(["date_modify", "insert_date"], datetime(2023, 6, 1))
    deal_keys = [("1", 1), ("1", 1), ("1", None), (None, 2), ("", 3)]
    staging_rows = [
        timestamps | {"project_id": project_id, "id": deal_id, "ingest_seq": 0}
        for project_id, deal_id in deal_keys
    ]
    pages = [
        page(
            n,
            {"result": [{"ID": 9, "DATE_MODIFY": f"2023-06-{day}T00:00:00"}]},
            project_id=str(n),
        )
        for n, day in [(1, 20), (2, 10)]
    ]
    return write_inputs(
        tmp_path / "inputs",
        crm_accounts=[project("1"), project("2"), project("3")],
        deals_staging=staging_rows,
        crm_pages=pages,
        dictionary_pages=[
            page(1, {"result": [{"ID": 1}, {"ID": 1}, {"ID": None}]}, "dim_status")
        ],
    )


def test_unchanged_export_is_not_rescanned(spark, crm_inputs, tmp_path):
    store_dir = str(tmp_path / "store")

    def count_export_scans(day: int, *tables: str) -> int:
        with scans(spark) as paths:
            crm_configured_run(
                spark,
                crm_inputs,
                tables,
                output=store_dir,
                run_time=datetime(2023, 7, day),
            )
        return sum("/exports/" in path for path in paths)

    def get_manifest_rows(export_no: int, *columns: str) -> list[tuple]:
        manifest_df = read_manifest(spark, store_dir).filter(f"export_no = {export_no}")
        return collect_rows(manifest_df, "table_name", "project_id", *columns)

    assert count_export_scans(1, "fact_deals", "dim_status") == 2
    assert count_export_scans(2, "fact_deals", "dim_status") == 0
    stable_cols = (
        "folder",
        "path",
        "IF(row_count > 0, string(files), NULL)",
        "row_count",
        "distinct_ids",
        "newest_change",
    )
    assert get_manifest_rows(2, *stable_cols) == get_manifest_rows(1, *stable_cols)
    assert [row[2:] for row in get_manifest_rows(1, "rows_loaded")] == [
        (3,),
        (0,),
        (0,),
        (1,),
        (1,),
        (0,),
    ]
    assert [
        row[2:] for row in get_manifest_rows(2, "rows_loaded", "files IS NULL")
    ] == [(3, False), (0, True), (0, True), (0, False), (0, True), (0, True)]
    assert count_export_scans(3, "dim_status") == 1
    assert count_export_scans(4, "dim_status") == 0
    assert get_manifest_rows(4, "rows_loaded", *stable_cols) == get_manifest_rows(
        3, "rows_loaded", *stable_cols
    )


def test_offboarding_reads_initial_counts_from_summary_stats(
    spark, crm_inputs, tmp_path
):
    history_rows = [
        AD_ACCOUNT | {"project_name": name, "ingest_seq": 0}
        for name in ("Project 1", "Project 1", "Project 2")
    ]
    write_inputs(
        tmp_path / "inputs",
        ad_accounts=[],
        ad_history=history_rows + [history_rows[0] | {"platform": "search"}],
    )
    store = Store(spark, tmp_path / "store")
    deals_delta_load(spark, crm_inputs, output=store)
    refresh_history(Run(spark, crm_inputs, store), SOCIAL)
    with scans(spark) as paths:
        counts_df = project_offboarding(spark, crm_inputs, ["1"], output=store)
    assert collect_rows(
        counts_df.filter("table_name IN ('ad_history', 'deals_staging')")
    ) == [
        ("ad_history", "Project 1", 2, 2, 0),
        ("ad_history", "Project 2", 1, 0, 1),
        ("deals_staging", None, 1, 0, 1),
        ("deals_staging", "", 1, 0, 1),
        ("deals_staging", "1", 4, 4, 0),
        ("deals_staging", "2", 1, 0, 1),
    ]
    # One scan for the handover export and one for the retained rows.
    assert sum(path.endswith("deals_staging.parquet") for path in paths) == 2
