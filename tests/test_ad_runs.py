"""Tests for the state that ad jobs persist across incremental runs and after a crash."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from leadloom import plain_sql
from leadloom.plans.ad_history import social_history_refresh
from leadloom.plans.ad_star import (
    ad_dimension_upsert,
    ads_full_run,
    search_star_build,
    social_star_build,
)
from leadloom.run import Run
from tests.helpers import (
    AD_ACCOUNT,
    SimulatedCrash,
    make_ad_page,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    crash_at_commit,
    write_inputs,
)

REGISTRY = [
    AD_ACCOUNT | {"source_name": "Social", "account_id": account} for account in (1, 2)
]


def make_report(*daily_spend: tuple, ad_id: int = 5) -> dict:
    return {
        "data": [
            {"ad_id": ad_id, "date_start": f"2023-06-{day:02d}", "spend": spend}
            for day, spend in daily_spend
        ]
    }


def stored(*rows: tuple) -> list[dict]:
    return [
        AD_ACCOUNT
        | {
            "ingest_seq": ingest_seq,
            "account_id": account_id,
            "ad_id": 5,
            "date": date(2023, 6, day),
            "spend": Decimal(spend),
        }
        for ingest_seq, (account_id, day, spend) in enumerate(rows)
    ]


def test_full_run_recovers_from_crash_at_each_step(
    spark, awkward_dir, tmp_path, monkeypatch
):
    for folder in ("quarantine", "ad_history_social", "ad_star_search"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_at_commit(patch, folder)
            ads_full_run(spark, awkward_dir, output=tmp_path)
    expected = (
        connect_duckdb(awkward_dir)
        .sql(plain_sql.build_statement("ads_full_run"))
        .fetchall()
    )
    assert_same_rows(
        collect_rows(
            ads_full_run(spark, awkward_dir, file_format="csv", output=tmp_path)
        ),
        expected,
    )


def test_refresh_overwrites_only_refetched_last_day_and_preserves_order(
    spark, tmp_path
):
    def run_refresh(day: int, *pages: dict) -> list[tuple]:
        history = stored((1, 1, 10), (1, 2, 5), (2, 2, 7))
        inputs = write_inputs(
            tmp_path / str(day),
            ad_accounts=REGISTRY,
            ad_history=history,
            ad_pages=list(pages),
        )
        social_history_refresh(
            spark, inputs, output=tmp_path, run_time=datetime(2023, 6, day)
        )
        commit_dir = Path(
            Run(spark, inputs, tmp_path)
            .folder("ad_history_social_csv")
            .current()[0]
            .path
        )
        rows = [
            row
            for path in sorted(commit_dir.rglob("*.csv"))
            for row in csv.DictReader(path.read_text().splitlines())
        ]
        return [
            (int(row["account_id"]), int(row["date"][-2:]), Decimal(row["spend"]))
            for row in rows
        ]

    failed_page = make_ad_page(2, make_report((2, 1)), account_id=2, status=500)
    assert run_refresh(
        3, make_ad_page(1, make_report((2, 9), (3, 4), (3, 4))), failed_page
    ) == [
        (1, 1, 10),
        (2, 2, 7),
        (1, 2, 9),
        (1, 3, 4),
    ]
    assert run_refresh(
        4,
        make_ad_page(3, make_report((2, 0), (3, 6))),
        make_ad_page(4, make_report(), account_id=2),
    ) == [
        (1, 1, 10),
        (1, 2, 9),
        (1, 3, 6),
    ]
    page_with_out_of_slice_duplicate = make_ad_page(
        5, make_report((3, 6), (5, 1)), slice_start=date(2023, 6, 4)
    )
    assert run_refresh(5, page_with_out_of_slice_duplicate) == [
        (1, 1, 10),
        (1, 2, 9),
        (1, 3, 6),
        (1, 5, 1),
    ]


def test_incremental_refresh_rewrites_only_changed_month_partitions(
    spark, tmp_path, monkeypatch
):
    days = [None, *(date(2022, month, 1) for month in range(1, 13)), date(2023, 6, 1)]
    # Rows were ingested newest first, so the maximum ingest_seq is in a partition that is not rewritten.
    history = [
        AD_ACCOUNT | {"ingest_seq": 100 - n, "ad_id": 5, "date": day}
        for n, day in enumerate(days)
    ]

    def run_refresh(day: int, *pages: dict) -> list[tuple]:
        inputs = write_inputs(
            tmp_path / str(day),
            ad_accounts=REGISTRY,
            ad_history=history,
            ad_pages=list(pages),
        )
        social_history_refresh(
            spark, inputs, output=tmp_path, run_time=datetime(2023, 6, day)
        )
        rows = collect_rows(
            Run(spark, inputs, tmp_path).read_ad_history(),
            "ingest_seq",
            "date",
            "spend",
        )
        return [row[1:] for row in rows]

    run_refresh(2, make_ad_page(1, make_report((1, 3), (2, 4))))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, "ad_history_social")
        run_refresh(3, make_ad_page(2, make_report((2, 5), (3, 6))))
    june_rows = [(date(2023, 6, day), spend) for day, spend in ((1, 3), (2, 5), (3, 6))]
    expected = [(day, None) for day in reversed(days[:-1])] + june_rows
    assert run_refresh(3, make_ad_page(2, make_report((2, 5), (3, 6)))) == expected
    assert run_refresh(4) == expected
    commits = Run(spark, tmp_path, tmp_path).folder("ad_history_social").commits()
    assert [len(list(Path(commit.path).glob("month=*"))) for commit in commits] == [
        14,
        1,
        0,
    ]


def test_star_schema_build_does_not_modify_other_platform(spark, awkward_dir, tmp_path):
    social_df = social_star_build(spark, awkward_dir, output=tmp_path)
    before = collect_rows(social_df), sorted((tmp_path / "ad_star_social").rglob("*"))
    search_star_build(spark, awkward_dir, output=tmp_path)
    assert (
        collect_rows(social_df),
        sorted((tmp_path / "ad_star_social").rglob("*")),
    ) == before
    (dimension_path,) = (tmp_path / "ad_star_social").glob("*/dim_ad")
    assert spark.read.parquet(str(dimension_path)).columns == [
        "cons_ad_id",
        "ad_id",
        "ad_name",
        "campaign_name",
        "source_id",
        "project_name",
    ]


def test_surrogate_keys_are_stable_across_upserts(spark, tmp_path):
    def run_upsert(day: int, *ad_ids: int) -> list[tuple]:
        pages = [
            make_ad_page(n, make_report((1, 1), ad_id=ad_id))
            for n, ad_id in enumerate(ad_ids)
        ]
        inputs = write_inputs(
            tmp_path / str(day),
            ad_accounts=REGISTRY,
            ad_history=stored((1, 1, 1)),
            ad_pages=pages,
        )
        dimension_df = ad_dimension_upsert(
            spark, inputs, output=tmp_path, run_time=datetime(2023, 6, day)
        )
        return collect_rows(dimension_df, "cons_ad_id", "ad_id", "is_new")

    assert run_upsert(1, 9, 5) == [(0, 5, False), (1, 9, True)]
    assert run_upsert(2, 3, 9) == [(0, 5, False), (1, 9, False), (2, 3, True)]
