"""Tests for fetching with stub clients. Hosts and responses are synthetic; no network calls are made."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PythonException

from leadloom import feeds, schemas
from leadloom.audits.blind_spots import crm_slice_gaps
from leadloom.audits.responses import crm_request_audit
from leadloom.plans.ad_history import social_history_refresh
from leadloom.plans.crm_loads import deals_delta_load
from leadloom.plans.dictionaries import status_dictionary_refresh
from leadloom.plans.fetching import ads_fetch_to_history, remote_page_fetch
from leadloom.plans.requests import fetch_manifest
from leadloom.run import Run
from leadloom.sources.fetch import FetchPolicy, Response
from leadloom.streaming.deals import stream_current_deals
from leadloom.streaming.pages import stream_page_ingest
from tests.helpers import (
    AD_ACCOUNT,
    SimulatedCrash,
    project,
    collect_rows,
    crash_at_commit,
    write_inputs,
)

NO_DELAY_POLICY = FetchPolicy(retry_seconds=0, pause_seconds=0)
LAST_SLICE = datetime(2023, 6, 30)


def write_registries(base_dir, *hosts: str) -> str:
    return write_inputs(
        base_dir / "inputs",
        crm_accounts=[project(host, url=host, start_date=LAST_SLICE) for host in hosts],
        ad_accounts=[
            AD_ACCOUNT | {"source_name": name} for name in ("social", "search")
        ],
        ad_history=[AD_ACCOUNT | {"ingest_seq": 1, "date": date(2023, 6, 29)}],
        tasks_staging=[{"project_id": hosts[0], "id": 8}],
    )


def test_fetch_paginates_retries_failures_and_lands_loadable_pages(spark, tmp_path):
    def make_client():
        def make_deal_response(deal_id, **paging):
            return 200, json.dumps(
                {"result": [{"ID": deal_id, "DATE_MODIFY": "2023-06-30T01:00:00"}]}
                | paging
            )

        responses_by_host = {
            "flaky": iter(
                [
                    None,
                    (200, '{"result":[{'),
                    make_deal_response(1, next=50),
                    (429, None),
                    (200, "{}"),
                    make_deal_response(2),
                ]
            ),
            "down": iter([(503, None)] * 10),
            "refusing": iter([(400, "{}")]),
            "looping": iter([make_deal_response(3, next=0)]),
        }

        def client(request, cursor):
            if request["feed"] == "social":
                return Response(
                    200,
                    json.dumps(
                        {"data": [{"ad_name": cursor, "date_start": "2023-06-30"}]}
                    ),
                    None if cursor else "more",
                )
            response = (
                (200, '{"results":[]}')
                if request["feed"] == "search"
                else next(responses_by_host[request["host"]])
            )
            if response is None:
                raise TimeoutError
            return response

        return client

    inputs = write_registries(tmp_path, "flaky", "down", "refusing", "looping")
    attempts_df = remote_page_fetch(
        spark, inputs, make_client, NO_DELAY_POLICY, [feeds.DEALS], output=tmp_path
    )
    landed_df = Run(spark, inputs, tmp_path).read(schemas.CRM_PAGES)
    flaky_pages = collect_rows(
        landed_df.filter("project_id = 'flaky'"), "page_id", "page_start", "status"
    )
    assert [row[1:] for row in flaky_pages] == [
        (0, None),
        (0, 200),
        (0, 200),
        (50, 429),
        (50, 200),
        (50, 200),
    ]
    assert collect_rows(
        crm_request_audit(spark, inputs, output=tmp_path),
        "project_id",
        "attempts",
        "verdict",
    ) == [
        ("down", 10, "failed"),
        ("flaky", 6, "ok"),
        ("looping", 1, "cut_short"),
        ("refusing", 1, "failed"),
    ]
    assert collect_rows(deals_delta_load(spark, inputs, output=tmp_path), "id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_rows(
        social_history_refresh(spark, inputs, output=tmp_path), "ad_name"
    ) == [(None,), ("more",)]

    rerun_df = remote_page_fetch(
        spark, inputs, lambda: 1 / 0, NO_DELAY_POLICY, [feeds.DEALS], output=tmp_path
    )
    assert collect_rows(rerun_df) == collect_rows(attempts_df)


def test_landed_pages_are_retained_and_ingested_once_by_batch_and_streaming_jobs(
    spark, tmp_path
):
    inputs = write_inputs(
        tmp_path / "inputs",
        crm_accounts=[project("a", start_date=datetime(2023, 6, 29))],
    )

    def client(request, cursor):
        day = request["slice_end"].date()
        if request["slice_start"].day == 29:
            return 400, None
        deal = {"ID": day.day + (cursor or 0), "DATE_MODIFY": f"{day}T14:00:00"}
        return 200, json.dumps(
            {
                "result": [deal] * (request["slice_end"].hour == 15),
                "next": None if cursor else "50",
            }
        )

    for run_time, expected_ids in [
        (datetime(2023, 6, 30, 18), [30, 80]),
        (datetime(2023, 7, 1, 18), [1, 30, 51, 80]),
    ]:
        options = {"output": tmp_path, "run_time": run_time}
        remote_page_fetch(
            spark, inputs, lambda: client, NO_DELAY_POLICY, [feeds.DEALS], **options
        )
        assert collect_rows(deals_delta_load(spark, inputs, **options), "id") == [
            (deal_id,) for deal_id in expected_ids
        ]
        assert collect_rows(
            stream_page_ingest(spark, inputs, **options), "int(id)"
        ) == [(deal_id,) for deal_id in expected_ids]
        assert collect_rows(
            stream_current_deals(spark, inputs, **options), "id", "versions_seen"
        ) == [(deal_id, 1) for deal_id in expected_ids]
        assert crm_slice_gaps(spark, inputs, **options).count() == 1


@pytest.mark.parametrize(
    "second_page",
    [(503, None), (200, '{"data":[],"next":"a"}')],
    ids=["failed", "cycle"],
)
def test_partially_fetched_report_does_not_update_history_or_watermark(
    spark, tmp_path, second_page
):
    existing_rows = [
        AD_ACCOUNT | {"ingest_seq": ad_id, "ad_id": ad_id, "date": date(2023, 6, 22)}
        for ad_id in (1, 2)
    ]
    inputs = write_inputs(
        tmp_path / "inputs",
        ad_accounts=[AD_ACCOUNT | {"source_name": "Feed"}],
        ad_history=existing_rows,
    )

    def client(request, cursor):
        day = request["slice_start"].date()
        report = {
            "data": [{"ad_id": 1, "date_start": str(day), "clicks": 9}],
            "next": "a" if day.day == 22 else None,
        }
        return second_page if cursor else (200, json.dumps(report))

    history_df = ads_fetch_to_history(
        spark, inputs, lambda: client, NO_DELAY_POLICY, source_names={"FEED": "social"}
    )
    assert collect_rows(history_df, "ad_id", "day(date)", "clicks") == [
        (1, 22, None),
        (2, 22, None),
    ]
    second_page = 200, '{"data":[]}'
    history_df = ads_fetch_to_history(
        spark, inputs, lambda: client, NO_DELAY_POLICY, source_names={"FEED": "social"}
    )
    assert collect_rows(history_df, "ad_id", "day(date)", "clicks") == [
        (1, 22, 9),
        (1, 29, 9),
    ]


def test_failed_dictionary_fetch_keeps_previous_version(spark, tmp_path):
    inputs = write_registries(tmp_path, "a")
    for day, response in enumerate(
        [
            (200, '{"result":[{"NAME":"old"}]}'),
            (200, '{"result":[{"NAME":"new"}]}'),
            (400, ""),
        ],
        1,
    ):
        options = {"output": tmp_path, "run_time": datetime(2023, 7, day)}
        remote_page_fetch(
            spark,
            inputs,
            lambda: lambda *_: response,
            NO_DELAY_POLICY,
            [feeds.STATUSES],
            **options,
        )
    assert collect_rows(
        status_dictionary_refresh(spark, inputs, output=tmp_path), "name"
    ) == [("new",)]


def test_interrupted_fetch_repeats_one_batch_and_is_not_partially_loaded(
    spark, tmp_path, monkeypatch
):
    inputs = write_inputs(
        tmp_path / "inputs",
        crm_accounts=[project("a", start_date=datetime(2023, 6, 1))],
    )
    call_log = tmp_path / "calls.txt"
    policy = replace(NO_DELAY_POLICY, requests_per_task=1)

    def client(request, cursor):
        day = request["slice_start"].date()
        with call_log.open("a") as file:
            file.write(f"{day}\n")
        return 200, json.dumps(
            {"result": [{"ID": day.day, "DATE_MODIFY": f"{day}T01:00:00"}]}
        )

    def fetch():
        return remote_page_fetch(
            spark, inputs, lambda: client, policy, [feeds.DEALS], output=tmp_path
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_commit(patch, "/crm_pages/_commits/00000003")
        fetch()
    num_sent = len(call_log.read_text().split())
    num_committed = Run(spark, inputs, tmp_path).read(schemas.CRM_PAGES).count()
    assert 0 < num_committed < num_sent < 30
    assert deals_delta_load(spark, inputs, output=tmp_path).isEmpty()

    assert fetch().select("request_id").distinct().count() == 30
    assert Counter(Counter(call_log.read_text().split()).values()) == {
        2: num_sent - num_committed,
        1: 30 - num_sent + num_committed,
    }
    assert collect_rows(deals_delta_load(spark, inputs, output=tmp_path), "id") == [
        (day,) for day in range(1, 31)
    ]


def test_subsequent_pages_share_one_retry_budget(spark, tmp_path):
    def client(request, cursor):
        return (
            (200, json.dumps({"result": [], "next": (cursor or 0) + 1}))
            if request["attempt"] == 3
            else (500, None)
        )

    inputs = write_inputs(tmp_path, crm_accounts=[project("a", start_date=LAST_SLICE)])
    calls_df = remote_page_fetch(
        spark,
        inputs,
        lambda: client,
        replace(NO_DELAY_POLICY, attempts=3),
        [feeds.DEALS],
    )
    outcomes = [outcome for _, outcome in collect_rows(calls_df, "call_no", "outcome")]
    assert outcomes == ["retry", "retry", "more"] * 2 + ["exhausted"]


def test_unexpected_client_exception_fails_job(spark, tmp_path):
    with pytest.raises(PythonException, match="KeyError"):
        remote_page_fetch(
            spark,
            write_registries(tmp_path, "a"),
            lambda: lambda request, cursor: request["typo"],
            NO_DELAY_POLICY,
        )


def test_requests_include_time_range_sort_order_and_entity_type(spark, tmp_path):
    manifest_df = fetch_manifest(spark, write_registries(tmp_path, "crm.one.example"))
    requests_by_feed = {
        feed: (endpoint, json.loads(params))
        for feed, endpoint, params in collect_rows(
            manifest_df, "feed", "endpoint", "params"
        )
    }
    assert (
        len(requests_by_feed)
        == manifest_df.count()
        == len(feeds.ALL_FEEDS) + len(feeds.PLATFORMS)
    )
    assert requests_by_feed["leads_stage_history"][1] == {
        "entityTypeId": "1",
        "filter[>=CREATED_TIME]": "2023-06-30 00:00:00",
        "filter[<=CREATED_TIME]": "2023-06-30 15:00:00",
        "order[CREATED_TIME]": "ASC",
        "order[ID]": "ASC",
    }
    assert requests_by_feed["dim_status"] == ("crm.status.list", {})
    assert requests_by_feed["tasks_history"][1] == {"taskId": "8"}
    assert requests_by_feed["social"][0] == "act_1/insights"
    assert json.loads(requests_by_feed["social"][1]["time_range"]) == {
        "since": "2023-06-29",
        "until": "2023-07-06",
    }
    assert requests_by_feed["search"][1]["query"].endswith(
        "WHERE segments.date BETWEEN '2022-01-01' AND '2023-06-30'"
    )
