"""End-to-end fetch, load and export tests, using a reference replay of recorded responses or small synthetic inputs."""

import shutil
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import duckdb
import pytest

from leadloom import feeds, plain_sql, schemas
from leadloom.plans.crm_export import EXPORTS_DIR
from leadloom.plans.crm_loads import deals_delta_load
from leadloom.plans.crm_run import (
    MANIFEST_NAME,
    crm_configured_run,
    crm_export_manifest,
)
from leadloom.plans.fetching import (
    UNMAPPED_AD_ACCOUNTS,
    ads_fetch_to_history,
    crm_fetch_to_export,
    remote_page_fetch,
)
from leadloom.plans.offboarding import IncompleteOffboardingError, project_offboarding
from leadloom.run import Run
from leadloom.sources.fetch import UNTHROTTLED_POLICY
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
from tests.replay import query_as_dicts, load_recordings, replay_request


@pytest.fixture(scope="module")
def sample(data_root):
    connection = connect_duckdb(data_root / "sf0.01")
    return data_root / "sf0.01", connection, load_recordings(connection)


def test_batched_fetch_matches_reference_replay(spark, sample):
    data_dir, connection, recordings = sample
    due_requests_sql = f"""
        FROM fetch_requests SEMI JOIN ({plain_sql.build_statement("crm_worklist")}) USING (project_id, feed)
        UNION ALL
        FROM fetch_requests
        SEMI JOIN (SELECT *, platform AS feed FROM ({plain_sql.build_statement("registered_ad_accounts")}))
        USING (project_name, feed, account_id, source_id)"""
    calls = [
        call
        for request in query_as_dicts(connection, due_requests_sql)
        for call in replay_request(request, recordings)[0]
    ]
    fetched_df = remote_page_fetch(
        spark, data_dir, policy=replace(UNTHROTTLED_POLICY, requests_per_task=15)
    )
    assert {call["outcome"] for call in calls} == {
        "more",
        "end",
        "broken",
        "retry",
        "refused",
        "exhausted",
    }
    assert_same_rows(
        collect_rows(fetched_df),
        [tuple(map(call.get, fetched_df.columns)) for call in calls],
    )


def test_crm_fetch_to_export_matches_replay_followed_by_full_run(
    spark, sample, tmp_path, monkeypatch
):
    data_dir, connection, recordings = sample
    due_requests_sql = f"""
        SELECT fetch_requests.* FROM fetch_requests
        JOIN ({plain_sql.build_statement("enabled_marks")}) USING (project_id, feed)
        WHERE feed IN ('dim_status', 'dim_deals_categories')
           OR feed IN ('fact_deals', 'fact_leads', 'deals_stage_history')
              AND slice_end >= mark AND slice_start <= cutoff"""
    pages, counts = [], Counter()
    for request in query_as_dicts(connection, due_requests_sql):
        calls, is_complete = replay_request(request, recordings)
        pages += [
            call | {"page_id": len(pages) + offset} for offset, call in enumerate(calls)
        ]
        for index, count in enumerate([1, len(calls), not is_complete]):
            counts[request["project_id"], request["feed"], index] += count
    table_names = (
        "crm_accounts",
        "deals_staging",
        "leads_staging",
        "stage_history_staging",
        "tasks_staging",
    )
    tables = {name: query_as_dicts(connection, f"FROM {name}") for name in table_names}
    tables["crm_pages"] = [row for row in pages if not row["feed"].startswith("dim")]
    tables["dictionary_pages"] = [row for row in pages if row["feed"].startswith("dim")]
    summary_rows = (
        connect_duckdb(write_inputs(tmp_path / "landed", **tables))
        .sql(plain_sql.build_statement("crm_full_run"))
        .fetchall()
    )
    expected = [
        (*row[:2], *(counts[*row[:2], index] for index in range(3)), *row[2:])
        for row in summary_rows
    ]

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, feeds.DEALS.final.name)
        crm_fetch_to_export(spark, data_dir, output=tmp_path)
    assert_same_rows(
        collect_rows(crm_fetch_to_export(spark, data_dir, output=tmp_path)), expected
    )


def test_ads_fetch_to_history_matches_refresh_from_reports_before_first_gap(
    spark, sample, tmp_path
):
    data_dir, connection, recordings = sample
    platform_expr = "if(lower(source_name) = 'video', 'social', source_name)"
    mapped_accounts_sql = (
        f"SELECT * REPLACE ({platform_expr} AS source_name) FROM ad_accounts"
    )
    landing_dir = write_inputs(
        tmp_path / "landed",
        ad_accounts=query_as_dicts(connection, mapped_accounts_sql),
        **{
            name: query_as_dicts(connection, f"FROM {name}")
            for name in ("ad_history", "fetch_requests")
        },
    )
    due_requests_sql = f"""
        SELECT * REPLACE (NULL AS project_id, slice_start::DATE AS slice_start, slice_end::DATE AS slice_end)
        FROM (SELECT *, feed AS platform FROM fetch_requests)
        JOIN (SELECT DISTINCT project_name, platform, account_id, source_id, mark
              FROM ({plain_sql.build_statement("ad_request_plan")})) USING (project_name, platform, account_id, source_id)
        WHERE slice_start::DATE <= '2023-06-30' AND slice_end::DATE >= mark"""
    replays = [
        (
            tuple(map(request.get, schemas.AD_ACCOUNT_SCHEMA)),
            request,
            *replay_request(request, recordings),
        )
        for request in query_as_dicts(connect_duckdb(landing_dir), due_requests_sql)
    ]
    gaps = [
        (account, request["slice_start"])
        for account, request, _, is_complete in replays
        if not is_complete
    ]
    pages = [
        call
        for account, request, calls, is_complete in replays
        if is_complete
        and request["slice_end"]
        <= min(
            (day for gap_account, day in gaps if gap_account == account),
            default=date.max,
        )
        for call in calls
    ]
    write_inputs(
        Path(landing_dir),
        ad_pages=[row | {"page_id": page_id} for page_id, row in enumerate(pages)],
    )
    expected_sql = f"SELECT {', '.join(schemas.AD_DAY_SCHEMA)} FROM ({plain_sql.build_statement('refreshed_ad_history')})"
    assert gaps
    assert_same_rows(
        collect_rows(ads_fetch_to_history(spark, data_dir, output=tmp_path)),
        connect_duckdb(landing_dir).sql(expected_sql).fetchall(),
    )
    unmapped = collect_rows(
        Run(spark, data_dir, tmp_path).read(UNMAPPED_AD_ACCOUNTS), "lower(source_name)"
    )
    assert unmapped and not {("social",), ("video",), ("search",)} & set(unmapped)


def make_deals_page(page_id: int, day: int, *deal_ids: int, **overrides) -> dict:
    records = [
        {"ID": deal_id, "DATE_MODIFY": f"2023-06-{day}T01:00:00"}
        for deal_id in deal_ids
    ]
    return page(
        page_id, {"result": records}, fetched_at=datetime(2023, 6, day, 2), **overrides
    )


def test_manifest_points_external_readers_to_latest_complete_export(
    spark, tmp_path, monkeypatch
):
    def read_latest_deals() -> list[tuple]:
        manifest_sql = f"FROM '{tmp_path / MANIFEST_NAME}/*.parquet' WHERE table_name = 'fact_deals'"
        ((files,),) = duckdb.sql(
            f"SELECT max_by(files, export_no) {manifest_sql}"
        ).fetchall()
        return duckdb.sql(
            f"SELECT id, day(date_modify) FROM read_csv({files}) ORDER BY id"
        ).fetchall()

    status_page = page(
        1, {"result": [{"ID": 1}]}, "dim_status", fetched_at=datetime(2023, 6, 20)
    )
    input_dir = write_inputs(
        tmp_path / "inputs",
        crm_accounts=[project("1", project_name="A + B/C")],
        crm_pages=[make_deals_page(1, 26, 1, 2), make_deals_page(2, 29, 2, 3)],
        dictionary_pages=[status_page],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, f"{EXPORTS_DIR}/_commits/00000002")
        crm_export_manifest(spark, input_dir, output=tmp_path)
    assert read_latest_deals() == [(1, 26), (2, 26)]

    manifest_df = crm_export_manifest(spark, input_dir, output=tmp_path)
    assert collect_rows(
        manifest_df.filter("folder = 'export/A + B/C'").drop("project_id", "folder")
    ) == [
        ("deals_stage_history", 0, 0, 0, 0, 0),
        ("dim_deals_categories", 0, 0, 0, 0, None),
        ("dim_status", 1, 1, 0, 0, None),
        ("fact_deals", 2, 3, 2, 1, 4),
        ("fact_leads", 0, 0, 0, 0, 0),
    ]
    assert read_latest_deals() == [(1, 26), (2, 29), (3, 29)]


def test_configured_run_loads_only_selected_feeds_including_history_of_new_tasks(
    spark, tmp_path
):
    task = {"id": 8, "changedDate": "2023-06-29T00:00:00", "ufCrmTask": ["D_1", "L_2"]}
    change = {"createdDate": "1.6.2023 9:05:00", "field": "TITLE"}
    pages = [
        page(1, {"result": [task]}, "tasks"),
        page(2, {"result": [change] * 2}, "tasks_history", task_id=8),
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        crm_accounts=[project("1")],
        crm_pages=[*pages, make_deals_page(3, 29, 1)],
    )
    assert collect_rows(
        crm_configured_run(
            spark, input_dir, ["tasks_history", "tasks"], output=tmp_path
        )
    ) == [
        ("1", "tasks", 2, 1, datetime(2023, 6, 29)),
        ("1", "tasks_history", 1, 1, datetime(2023, 6, 1, 9, 5)),
    ]
    assert not (tmp_path / feeds.DEALS.table.name).exists()


def test_offboarding_resumes_after_crash_and_intervening_load_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    input_dir = write_inputs(
        tmp_path / "inputs",
        crm_accounts=[
            project("7"),
            project("41", project_name="Shared"),
            project("007", project_name="Shared"),
        ],
        deals_staging=[
            {"project_id": project_id, "id": 1} for project_id in ("7", "7", "007")
        ],
        crm_pages=[make_deals_page(1, 29, 2, project_id="7")],
        ad_history=[
            {"project_name": name, "platform": "social"}
            for name in ("Project 7", "Shared")
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, feeds.DEALS.table.name)
        crash_at_commit(patch, f"{tmp_path.name}/crm_pages")
        project_offboarding(spark, input_dir, output=tmp_path)
    deals_delta_load(spark, input_dir, output=tmp_path)
    with pytest.raises(
        IncompleteOffboardingError, match="fact_deals_tmp/commit=00000001-append"
    ) as exc_info:
        project_offboarding(spark, input_dir, output=tmp_path)
    for folder in exc_info.value.folders:
        shutil.rmtree(folder)
    for _ in range(2):
        assert collect_rows(project_offboarding(spark, input_dir, output=tmp_path)) == [
            ("ad_history", "Project 7", 1, 1, 0),
            ("ad_history", "Shared", 1, 0, 1),
            ("crm_pages", "7", 1, 1, 0),
            ("deals_staging", "007", 1, 0, 1),
            ("deals_staging", "7", 3, 3, 0),
        ]
