"""Check each job's output against hand-computed results for a small synthetic project."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from leadloom.jobs import all_jobs
from tests.helpers import (
    AD_ACCOUNT,
    make_ad_page,
    assert_same_rows,
    page,
    project,
    collect_rows,
    write_inputs,
)

SECONDS_PER_DAY = 86_400


def june_datetime(day: int) -> datetime:
    return datetime(2023, 5, 31) + timedelta(day)


def stored(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    """Build rows for project 1 in ingestion order. Timestamps are given as days of June 2023."""

    def convert_value(name: str, value: object) -> object:
        return (
            june_datetime(value)
            if name != "date" and ("date" in name or "time" in name)
            else value
        )

    base_row = {"project_id": "1", "insert_date": june_datetime(20)} | common_fields
    return [
        base_row
        | {"ingest_seq": seq}
        | {
            name: convert_value(name, value)
            for name, value in zip(columns.split(), row)
        }
        for seq, row in enumerate(rows)
    ]


SEARCH_RECORD = {
    "ad_group": {"id": 7},
    "campaign": {},
    "metrics": {"impressions": 8, "cost_micros": 1_500_000},
    "segments": {"date": "2023-06-07"},
}
TASK = {"id": 3, "changedDate": "2023-06-10T00:00:00", "ufCrmTask": ["D_10", "D_10"]}
LEADS = [
    {"ID": 4, "DATE_MODIFY": "2023-06-13T23:00:00+03:00"},
    {"id": 5, "DATE_MODIFY": "2023-06-30T16:00:00"},
]
BRANDS = [{"ID": 1, "VALUE": "Zeta"}, {"ID": 2, "VALUE": "Alfa"}]
TABLES = {
    "crm_accounts": [project("1", project_name="One")],
    "ad_accounts": [
        AD_ACCOUNT | {"source_name": "Social"},
        AD_ACCOUNT | {"source_name": "search", "account_id": 2},
    ],
    "leads_staging": stored(
        "id date_create date_modify status_id utm_source utm_campaign name last_name",
        (1, 5, 5, "NEW", " Social", "spring ", "Ann", "Lee"),
        (1, 5, 6, "CONVERTED", " Social", "spring ", "Ann", "Lee"),
        (1, 5, 6, "CONVERTED", " Social", "spring ", "Ann", "Lee"),
        (2, 6, 6, "CONVERTED", "search", None, "ann ", "Lea"),
        (3, 12, 12, "NEW", None, None, "Ann", "Other"),
        contact_id="c",
        birthdate="1990-01-01",
    ),
    "deals_staging": stored(
        "id date_create date_modify insert_date stage_id opportunity lead_id category_id",
        (12, -9, -9, 8, "NEW", "on request", 99, "0"),
        (10, 7, 7, 8, "NEW", "100", 2, "0"),
        (10, 7, 9, 10, "WON", "300", 2, "0"),
        (11, 15, 16, 17, "C2:WON", "60", 1, "2"),
        (11, 15, 15, 18, "C2:NEW", "60", 1, "2"),
    ),
    "stage_history_staging": stored(
        "id owner_id created_time stage_id stage_semantic_id",
        ("1", "10", 7, "NEW", "P"),
        ("2", "10", 9, "WON", "S"),
        ("2", "10", 9, "WON", "S"),
        ("3", "12", 1, "NEW", "P"),
        ("4", "12", 2, "OFFER", "P"),
        ("5", "77", 3, "NEW", "P"),
    ),
    "tasks_staging": stored(
        "id changeddate ufcrmtask", (1, 8, "D_10"), (2, 9, "D_10"), (2, 9, "L_55")
    ),
    "task_history_staging": stored(
        "task_id created_date field_name value_after",
        (1, 1, "DEADLINE", "later"),
        (1, 2, "STATUS", "5"),
        (1, 3, "STATUS", "2"),
        (2, 4, "PRIORITY", "5"),
    ),
    "ad_history": stored(
        "platform account_id ad_id campaign_id campaign_name date clicks spend",
        ("social", 1, 5, 3, "Spring", date(2023, 6, 5), 4, Decimal(20)),
        ("social", 1, 5, 3, "Spring", date(2023, 6, 5), 4, Decimal(20)),
        ("social", 1, 5, 3, "Summer", date(2023, 6, 8), 1, Decimal(5)),
        ("social", 1, 6, 3, "Summer", date(2023, 6, 8), 1, Decimal(15)),
        ("social", 9, 5, 3, "Summer", date(2023, 6, 8), 0, Decimal(10)),
        ("search", 2, 7, 4, "Brand", date(2023, 6, 6), 3, Decimal(60)),
        **AD_ACCOUNT,
    ),
    "ad_pages": [
        make_ad_page(
            1,
            {
                "data": [
                    {"ad_id": 5, "date_start": "2023-06-08", "clicks": 2, "spend": 6},
                    "no object",
                ]
            },
        ),
        make_ad_page(
            2, {"results": [SEARCH_RECORD] * 2}, platform="search", account_id=2
        ),
        make_ad_page(3, None, status=500),
    ],
    "crm_pages": [
        page(
            1,
            {
                "result": [
                    {
                        "ID": 10,
                        "DATE_MODIFY": "2023-06-08T00:00:00",
                        "UF_CRM_101": [1, 2],
                    }
                ],
                "next": 50,
            },
        ),
        page(2, {"result": LEADS}, "fact_leads"),
        page(
            3,
            {"result": {"items": [{"ID": 6, "CREATED_TIME": "2023-06-16T00:00:00"}]}},
            "deals_stage_history",
        ),
        page(
            4,
            {
                "result": {
                    "items": [{"ID": 1, "CREATED_TIME": "2023-06-05T00:00:00"}] * 2
                }
            },
            "leads_stage_history",
        ),
        page(5, {"result": [TASK, TASK | {"id": 4, "ufCrmTask": False}]}, "tasks"),
    ],
    "dictionary_pages": [
        page(
            1,
            {
                "result": [
                    {"ENTITY_ID": "DEAL_STAGE", "STATUS_ID": "WON", "NAME": "Sold"}
                ]
            },
            "dim_status",
        ),
        page(
            2,
            {"result": {"categories": [{"id": 0, "name": "Cars", "sort": ""}]}},
            "dim_deals_categories",
        ),
        page(3, {"result": [{"ID": 7, "UF_DEPARTMENT": [1, None, 2]}]}, "users"),
        page(4, {"result": {"UF_CRM_101": {"items": BRANDS}}}, "dim_custom_fields"),
    ],
}

# Maps each job to the column expressions to check, followed by the expected rows.
EXPECTED = {
    "scan_leads": ["id hour(date_modify)", (4, 23), (5, 16)],
    "scan_stage_history": ["id", ("1",), ("1",), ("6",)],
    "scan_search_report": ["ad_id spend", (7, 1.5), (7, 1.5)],
    "leads_delta_load": [
        "id day(insert_date)",
        *[(1, 20)] * 3,
        (2, 20),
        (3, 20),
        (4, 30),
    ],
    "stage_history_delta_load": ["int(id)", (1,), (2,), (2,), (3,), (4,), (5,), (6,)],
    "lead_stage_history_load": ["id day(created_time)", ("1", 5)],
    "task_links_load": [
        "id ufcrmtask",
        (1, "D_10"),
        (2, "D_10"),
        (2, "L_55"),
        (3, "D_10"),
        (3, "D_10"),
    ],
    "category_dictionary_refresh": ["id name sort", ("0", "Cars", None)],
    "user_dictionary_refresh": ["id uf_department", (7, "1,2")],
    "search_history_refresh": ["day(date) impressions spend", (7, 8, 1.5)],
    "leads_rebuild": ["id status_id", (1, "CONVERTED"), (2, "CONVERTED"), (3, "NEW")],
    "stage_history_rebuild": ["int(id)", (1,), (2,), (3,), (4,), (5,)],
    "deals_latest_version": [
        "id stage_id staged_rows",
        (10, "WON", 2),
        (11, "C2:WON", 2),
        (12, "NEW", 1),
    ],
    "leads_latest_version": [
        "id day(date_modify) staged_rows",
        (1, 6, 3),
        (2, 6, 1),
        (3, 12, 1),
    ],
    "lead_staging_compaction": ["ingest_seq copies", (0, 1), (2, 2), (3, 1), (4, 1)],
    "deal_version_history": [
        "id version_no day(valid_to)",
        *[(10, 1, 9), (10, 2, None), (11, 1, 16), (11, 2, None), (12, 1, None)],
    ],
    "crm_high_water_marks": [
        "feed staged_rows day(mark)",
        *[
            ("fact_deals", 5, 16),
            ("fact_leads", 5, 12),
            ("deals_stage_history", 6, 9),
            ("tasks", 3, 9),
        ],
    ],
    "crm_request_plan": [
        "slice_no",
        *((slice_no,) for days in (15, 19, 22) for slice_no in range(days)),
    ],
    "open_tasks": ["task_id links", (2, 2)],
    "page_chain_walk": [
        "page_id outcome",
        (1, "broken"),
        (2, "end"),
        (3, "end"),
        (4, "end"),
        (5, "end"),
    ],
    "crm_field_profile": [
        "field occurrences spellings is_loaded",
        *[
            ("id", 1, 1, True),
            ("id", 2, 2, True),
            ("date_modify", 1, 1, True),
            ("date_modify", 2, 1, True),
        ],
        ("uf_crm_101", 1, 1, False),
    ],
    "ad_request_audit": [
        "request_id verdict",
        (1, "bad_records"),
        (2, "ok"),
        (3, "failed"),
    ],
    "ad_quarantine": ["page_id reason", (1, "not_object"), (3, "http_status")],
    "ad_history_gaps": [
        "day(gap_start) missing_days spend_before spend_after",
        (6, 2, 40, 20),
    ],
    "ad_last_day_restatement": [
        "ad_id new_spend change",
        (5, 6, "restated"),
        (6, None, "removed"),
        (7, None, "removed"),
    ],
    "search_collapse_audit": [
        "records kept_rows spend lost_impressions lost_spend",
        (2, 1, 3, 8, 1.5),
    ],
    "changes_behind_mark": ["id day(date_modify) day(mark)", (10, 8, 16)],
    "reopened_tasks": ["task_id day(last_closed) status", (1, 2, "2")],
    "unregistered_ad_accounts": ["account_id history_rows spend", (9, 1, 10)],
    "unkeyed_ad_spend": ["ad_id account_id keyed_account_id spend", (5, 9, 1, 10)],
    "crm_reference_check": [
        "relation missing_id",
        ("deal_lead", "99"),
        ("event_deal", "77"),
        ("task_lead", "55"),
    ],
    "stage_reconciliation": [
        "deal_id verdict",
        *[
            ("10", "match"),
            ("11", "no_history"),
            ("12", "deal_behind"),
            ("77", "no_deal"),
        ],
    ],
    "staging_load_report": [
        "day(load_date) staged_rows refetched_rows out_of_order_rows",
        *[(8, 2, 0, 0), (10, 1, 0, 0), (17, 1, 0, 0), (18, 1, 0, 1), (20, 5, 1, 0)],
    ],
    "version_rule_audit": [
        "id verdict",
        (1, "ok"),
        (2, "ok"),
        (3, "ok"),
        (10, "ok"),
        (11, "lost"),
        (12, "ok"),
    ],
    "ad_spend_rollup": [
        "depth ads spend",
        *[(0, 3, 110), (1, 3, 110), (2, 2, 50), (2, 1, 60)],
        *(
            (depth, *account_totals)
            for depth in (3, 4)
            for account_totals in [(2, 40), (1, 10), (1, 60)]
        ),
    ],
    "top_ads_monthly": [
        "ad_id place spend spend_share",
        (5, 1, 35, 0.7),
        (6, 2, 15, 0.3),
        (7, 1, 60, 1.0),
    ],
    "task_cycle_times": [
        "tasks closed_tasks reopened_tasks median_seconds",
        (2, 1, 1, SECONDS_PER_DAY),
    ],
    "deal_enum_attributes": ["id brand city", (10, "Alfa|Zeta", None)],
    "deal_task_summary": [
        "id tasks open_tasks deadline_changes",
        (10, 2, 1, 1),
        (11, 0, 0, 0),
        (12, 0, 0, 0),
    ],
    "deals_enriched": [
        "id stage_name category_name amount lead_status",
        *[
            (10, "Sold", "Cars", 300, "CONVERTED"),
            (11, None, None, 60, "CONVERTED"),
            (12, None, "Cars", None, None),
        ],
    ],
    "deals_month_end_snapshots": [
        "month(month_end) stage_id total_amount",
        *[(5, "NEW", 0), (6, "NEW", 0), (6, "WON", 300), (6, "C2:WON", 60)],
    ],
    "deal_touch_attribution": [
        "source touches first_touch last_touch round(equal_share,6)",
        *[
            ("social", 2, 360, 0, 170.0),
            ("search", 2, 0, 300, 170.0),
            ("none", 1, 0, 60, 20.0),
        ],
    ],
    "lead_cohort_conversion": [
        "day(week) source with_deal with_deal_in_7_days won_amount",
        *[(5, "social", 1, 0, 60), (5, "search", 1, 1, 300), (12, None, 0, 0, 0)],
    ],
    "campaign_return_on_spend": [
        "campaign_id spend leads revenue return_on_spend",
        (3, 50, 1, 60, 1.2),
        (4, 60, 0, 0, 0.0),
    ],
    "marketing_funnel_daily": [
        "day(day) spend leads revenue cost_per_lead",
        *[(5, 20, 1, 60, 20.0), (6, 60, 1, 300, 60.0), (8, 30, 0, 0, None)],
    ],
    "duplicate_leads": ["id duplicate_of edits", (2, 1, 1)],
    "stage_funnel": [
        "stage_id deals_reached deals_won cohort_deals",
        ("NEW", 3, 1, 3),
        ("OFFER", 1, 0, 3),
        ("WON", 1, 1, 3),
    ],
    "stage_moves_with_amount": [
        "owner_id move_no amount",
        *[
            ("10", 1, 100),
            ("10", 2, 300),
            ("12", 1, None),
            ("12", 2, None),
            ("77", 1, None),
        ],
    ],
    "stage_transitions": [
        "to_stage median_seconds share",
        ("WON", 2.0 * SECONDS_PER_DAY, 0.5),
        ("OFFER", 1.0 * SECONDS_PER_DAY, 0.5),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job. Jobs run concurrently because no single job saturates the machine."""
    input_dir = write_inputs(tmp_path_factory.mktemp("example"), **TABLES)
    jobs = all_jobs()

    def run_job(name: str) -> list[tuple]:
        return collect_rows(jobs[name](spark, input_dir), *EXPECTED[name][0].split())

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][1:])
