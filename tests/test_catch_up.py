"""Tests for catching up ad history from multiple pending landing batches. The small inputs are synthetic."""

import json
from collections import defaultdict
from datetime import date, datetime, timedelta

import duckdb
import pytest

from leadloom import plain_sql, schemas
from leadloom.plans.ad_history import (
    MANIFEST_NAME,
    UNSETTLED_DAYS,
    ads_catch_up_run,
    social_history_refresh,
)
from leadloom.plans.fetching import remote_page_fetch
from leadloom.run import Run
from leadloom.sources.fetch import UNTHROTTLED_POLICY
from tests.helpers import (
    AD_ACCOUNT,
    SimulatedCrash,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    crash_at_commit,
    write_inputs,
)
from tests.replay import (
    query_as_dicts,
    assign_page_ids,
    load_recordings,
    replay_request,
)

TODAY = date(2023, 6, 30)


def account_of(row: dict) -> tuple:
    return tuple(map(row.get, schemas.AD_ACCOUNT_SCHEMA))


def get_account_day_results(
    connection: duckdb.DuckDBPyConnection, completed_ids: set[int]
) -> dict:
    """Map each requested (account, day) to whether all its requests completed and the rows from those that did."""
    records = defaultdict(list)
    request_ids_by_key = defaultdict(set)
    for record in query_as_dicts(
        connection,
        f"FROM ({plain_sql.build_statement('checked_ad_records')}) WHERE is_well_formed",
    ):
        records[record["request_id"], account_of(record), record["date"]].append(
            tuple(map(record.get, schemas.AD_DAY_SCHEMA))
        )
    for page in query_as_dicts(
        connection, "FROM ad_pages WHERE slice_start <= slice_end"
    ):
        for offset in range((page["slice_end"] - page["slice_start"]).days + 1):
            request_ids_by_key[
                account_of(page), page["slice_start"] + timedelta(offset)
            ].add(page["request_id"])
    return {
        key: (
            request_ids <= completed_ids,
            [
                row
                for request_id in request_ids & completed_ids
                for row in records[request_id, *key]
            ],
        )
        for key, request_ids in request_ids_by_key.items()
    }


def reference_catch_up(data_dir, scratch_dir) -> tuple[set, set]:
    """Compute the expected ad history rows and unsettled days, one account and day at a time."""
    connection = connect_duckdb(data_dir)
    requests_query = f"""
        SELECT * REPLACE (slice_start::DATE AS slice_start, slice_end::DATE AS slice_end)
        FROM (SELECT *, feed AS platform FROM fetch_requests)
        SEMI JOIN ({plain_sql.build_statement("registered_ad_accounts")})
        USING (project_name, platform, account_id, source_id)"""
    recordings = load_recordings(connection)
    calls = assign_page_ids(
        [
            call
            for request in query_as_dicts(connection, requests_query)
            for call in replay_request(request, recordings)[0]
        ]
    )
    valid_page_rows = connection.sql(
        f"SELECT request_id FROM ({plain_sql.build_statement('opened_ad_pages')}) WHERE is_good"
    ).fetchall()
    completed_ids = {call["request_id"] for call in calls if call["outcome"] == "end"}
    batches = [
        get_account_day_results(
            connect_duckdb(write_inputs(scratch_dir, ad_pages=calls)), completed_ids
        ),
        get_account_day_results(
            connection, {request_id for (request_id,) in valid_page_rows}
        ),
    ]

    history, unsettled_days = defaultdict(list), set()
    for row in query_as_dicts(
        connection, "FROM ad_history WHERE platform IN ('social', 'search')"
    ):
        history[account_of(row), row["date"]].append(
            tuple(map(row.get, schemas.AD_DAY_SCHEMA))
        )
    for account in map(
        account_of,
        query_as_dicts(connection, plain_sql.build_statement("registered_ad_accounts")),
    ):
        watermark = max(
            (
                day
                for history_account, day in history
                if history_account == account and day
            ),
            default=date(2022, 1, 1),
        )
        for key in (
            (account, watermark + timedelta(offset))
            for offset in range((TODAY - watermark).days + 1)
        ):
            candidates = [batch[key] for batch in batches if key in batch]
            settled_candidates = [rows for is_settled, rows in candidates if is_settled]
            if candidates:
                history[key] = (
                    settled_candidates[0]
                    if settled_candidates
                    else history[key]
                    or next((rows for _, rows in candidates if rows), [])
                )
            if candidates and not settled_candidates:
                unsettled_days.add((*account, key[1]))
    return {row for rows in history.values() for row in rows}, unsettled_days


def test_catch_up_uses_one_source_per_day_and_manifest_lists_output_files(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = data_root / "sf0.01"
    store = tmp_path / "store"
    expected_rows, unsettled_days = reference_catch_up(data_dir, tmp_path / "fetched")
    remote_page_fetch(spark, data_dir, crm_feeds=[], output=store)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, "ad_history_social")
        ads_catch_up_run(spark, data_dir, output=store)
    assert_same_rows(
        collect_rows(ads_catch_up_run(spark, data_dir, output=store)), expected_rows
    )
    assert unsettled_days
    assert_same_rows(
        collect_rows(
            Run(spark, data_dir, store).read(UNSETTLED_DAYS).drop("insert_date")
        ),
        unsettled_days,
    )

    files_before = sorted(store.rglob("*"))
    assert_same_rows(
        collect_rows(
            ads_catch_up_run(
                spark, data_dir, output=store, run_time=datetime(2023, 7, 1)
            )
        ),
        expected_rows,
    )
    assert sorted(store.rglob("*")) == files_before
    entries = [
        json.loads(path.read_text()) for path in (store / MANIFEST_NAME).glob("*.json")
    ]
    for project in (project for entry in entries for project in entry["projects"][:3]):
        exported_rows = duckdb.read_csv(
            [path.removeprefix("file:") for path in project["files"]],
            hive_partitioning=False,
        )
        assert exported_rows.select("project_name").distinct().fetchall() == [
            (project["project_name"],)
        ]
    assert sum(len(entry["projects"]) for entry in entries) == len(
        {row[:2] for row in expected_rows}
    )


@pytest.mark.parametrize("refresh", [social_history_refresh, ads_catch_up_run])
def test_restated_day_counts_once_and_failed_fetch_does_not_override_successful_one(
    spark, tmp_path, refresh
):
    history = [
        AD_ACCOUNT | {"ingest_seq": day, "date": date(2023, 6, day), "clicks": 1}
        for day in (26, 27)
    ]
    inputs = write_inputs(
        tmp_path / "inputs",
        ad_accounts=[AD_ACCOUNT | {"source_name": "social"}],
        ad_history=history,
    )

    def make_response(clicks: int, *days: int, **pagination) -> tuple:
        return 200, json.dumps(
            {
                "data": [
                    {"date_start": f"2023-06-{day}", "clicks": clicks} for day in days
                ]
            }
            | pagination
        )

    for hour, response in enumerate(
        [
            make_response(2, 27, 28),
            make_response(3, 27, 29),
            make_response(4, 27, 30, next="a"),
            (400, ""),
        ]
    ):
        options = {
            "output": tmp_path / "store",
            "run_time": datetime(2023, 6, 30, hour),
        }
        remote_page_fetch(
            spark,
            inputs,
            lambda: lambda _, cursor: (400, "") if cursor else response,
            UNTHROTTLED_POLICY,
            **options,
        )
    assert collect_rows(refresh(spark, inputs, **options), "day(date)", "clicks") == [
        (26, 1),
        (27, 3),
        (29, 3),
    ]
