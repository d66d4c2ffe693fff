"""Tests for repairing gaps left by failed time slices. The small inputs are synthetic."""

import json
import random
from datetime import datetime

import pytest

from leadloom import feeds, plain_sql, schemas
from leadloom.operators.ranges import filter_overlapping
from leadloom.plans.crm_repair import FAILED_REPAIRS, crm_gap_repair
from leadloom.run import Run
from leadloom.sources.fetch import UNTHROTTLED_POLICY
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    connect_duckdb,
    make_df,
    page,
    project,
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

STATEMENTS = {
    "fact_deals": ("deal_records", "deals_delta_load", "stage_id"),
    "fact_leads": ("lead_records", "leads_delta_load", "status_id"),
    "deals_stage_history": ("event_records", "stage_history_delta_load", "stage_id"),
}


def reference_gap_repair(data_dir, scratch_dir) -> tuple[list, list]:
    """Return the expected appended records and still-failing request IDs, using naive joins against all gaps."""
    input_db = connect_duckdb(data_dir)
    input_db.execute(
        f"""
        CREATE TABLE gaps AS
        SELECT project_id, feed, min(slice_start) AS gap_start, max(slice_end) AS gap_end, load_start
        FROM crm_pages JOIN ({plain_sql.build_statement("enabled_feeds")}) USING (project_id, feed)
        ANTI JOIN (FROM ({plain_sql.build_statement("chain_pages")}) WHERE outcome = 'end')
             USING (project_id, feed, request_id)
        WHERE feed IN {tuple(STATEMENTS)} GROUP BY project_id, feed, request_id, load_start"""
    )
    gap_requests_sql = """
        SELECT DISTINCT fetch_requests.* FROM fetch_requests JOIN gaps USING (project_id, feed)
        WHERE slice_start <= gap_end AND gap_start <= slice_end AND slice_start <= slice_end AND gap_start <= gap_end"""
    recordings = load_recordings(input_db)
    replays = [
        replay_request(request, recordings)
        for request in query_as_dicts(input_db, gap_requests_sql)
    ]
    completed_pages = assign_page_ids(
        [call for calls, is_complete in replays if is_complete for call in calls]
    )
    landing_db = connect_duckdb(
        write_inputs(scratch_dir, crm_pages=completed_pages, dictionary_pages=[])
    )
    appended = []
    for feed in feeds.CORE_DELTA_FEEDS:
        (records_query, load_query, stage_column), columns = STATEMENTS[
            feed.name
        ], ", ".join(feed.final.columns)
        input_db.register(
            "fetched",
            landing_db.sql(plain_sql.build_statement(records_query)).to_arrow_table(),
        )
        appended += input_db.sql(
            f"""
            SELECT '{feed.name}', project_id, id::VARCHAR, {feed.change_time}, {stage_column} FROM (
                SELECT {columns} FROM fetched JOIN gaps USING (project_id, feed)
                WHERE {feed.change_time} BETWEEN gap_start AND gap_end
                  AND {feed.change_time} BETWEEN load_start AND '2023-06-30 15:00:00'
                EXCEPT SELECT {columns} FROM ({plain_sql.build_statement(load_query)}))"""
        ).fetchall()
        input_db.unregister("fetched")
    return appended, [
        (calls[0]["request_id"],) for calls, is_complete in replays if not is_complete
    ]


def test_repair_matches_reference_after_crash_and_is_idempotent(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = data_root / "sf0.01"
    output_dir = tmp_path / "store"
    expected_rows, expected_failures = reference_gap_repair(
        data_dir, tmp_path / "fetched"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, "fact_leads_tmp/_commits/00000002")
        crm_gap_repair(spark, data_dir, output=output_dir)
    assert expected_rows
    assert_same_rows(
        collect_rows(crm_gap_repair(spark, data_dir, output=output_dir)), expected_rows
    )
    run = Run(spark, data_dir, output_dir)
    assert_same_rows(
        collect_rows(run.read(FAILED_REPAIRS), "request_id"), expected_failures
    )
    ingest_seqs = collect_rows(run.read(schemas.DEALS_STAGING), "ingest_seq")
    assert len(ingest_seqs) == len(set(ingest_seqs))
    assert crm_gap_repair(
        spark, data_dir, output=output_dir, run_time=datetime(2023, 6, 30, 18, 0, 1)
    ).isEmpty()


def test_gap_is_refetched_until_repaired(spark, tmp_path):
    def make_deal(day: int) -> dict:
        return {"ID": day, "DATE_MODIFY": f"2023-06-{day:02d}T12:00:00"}

    def make_slice_page(day: int, **overrides) -> dict:
        bounds = {
            "slice_start": datetime(2023, 6, day),
            "slice_end": datetime(2023, 6, day + 1),
        }
        return page(day, {"result": [make_deal(day)]}, **bounds, **overrides)

    pages = [
        make_slice_page(1, status=500),
        make_slice_page(5, status=None),
        make_slice_page(9),
    ]
    inputs = write_inputs(
        tmp_path / "inputs", crm_accounts=[project("1")], crm_pages=pages
    )

    def make_response(*days: int) -> tuple:
        return 200, json.dumps({"result": list(map(make_deal, days))})

    def run_repair(hour: int, responses_by_day: dict) -> list[tuple]:
        def client(request: dict, _) -> tuple:
            return responses_by_day[request["slice_start"].day]

        options = {
            "output": tmp_path / "store",
            "run_time": datetime(2023, 6, 30, hour),
        }
        return collect_rows(
            crm_gap_repair(
                spark, inputs, lambda: client, UNTHROTTLED_POLICY, **options
            ),
            "id",
        )

    assert run_repair(1, {1: make_response(1, 1, 3, 9), 5: (400, "")}) == [("1",)]
    assert run_repair(2, {5: make_response(1, 5)}) == [("5",)]


def test_filter_overlapping_matches_brute_force(splitting_spark):
    rng = random.Random(4)

    def make_intervals(count: int) -> list[tuple]:
        starts = [rng.randrange(100) for _ in range(count)]
        return [
            (rng.choice("aab"), start, rng.choice([None, *range(start - 1, start + 9)]))
            for start in starts
        ]

    rows = make_intervals(300)
    ranges = make_intervals(20)
    schema = "key STRING, slice_start BIGINT, slice_end BIGINT"

    def expand_interval(key: str, start: int, end: int | None) -> set:
        return {(key, point) for point in range(start, -1 if end is None else end + 1)}

    expected = [
        row
        for row in rows
        if any(
            expand_interval(*row) & expand_interval(*interval) for interval in ranges
        )
    ]
    dfs = (make_df(splitting_spark, schema, intervals) for intervals in (rows, ranges))
    assert_same_rows(
        collect_rows(filter_overlapping(*dfs, ["key"], "slice_start", "slice_end")),
        expected,
    )
