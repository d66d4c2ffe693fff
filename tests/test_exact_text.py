"""Tests for lossless number parsing and quarantining of malformed input. Responses and sheets are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from leadloom import schemas
from leadloom.audits.responses import crm_quarantine
from leadloom.plans.crm_loads import custom_fields_load, task_history_load
from leadloom.plans.crm_resume import crm_load_resume
from leadloom.plans.dictionaries import enum_dimensions_refresh
from leadloom.plans.requests import REGISTRY_PROBLEMS, crm_worklist
from leadloom.plans.scans import scan_deals, scan_social_insights
from leadloom.run import Run
from tests.helpers import make_ad_page, page, project, collect_rows, write_inputs

DEAL = r"""{"ID": 1, "DATE_MODIFY": "2023-06-29T00:00:00", "OPPORTUNITY": 1234567890123456.78,
    "UTM_SOURCE": "a \":1.50, [2.50]", "UF_LIST": [ 0.0005, {"x":-1.10}, 1.5 ], "UF_ZERO": 0.00}"""
CHANGE = '{"createdDate":"1.6.2023 0:0:0","field":"COST","value":{"from":12345678.5,"to":0.0005}}'


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    bounds = {"slice_start": datetime(2023, 6, 29), "slice_end": datetime(2023, 6, 30)}
    return write_inputs(
        tmp_path_factory.mktemp("numbers"),
        crm_accounts=[project("1")],
        deals_staging=[{"project_id": "1", "id": 5}] * 2,
        tasks_staging=[{"project_id": "1", "id": 8}],
        crm_pages=[
            page(1, f'{{"result":[{DEAL}]}}', **bounds),
            page(2, f'{{"result":[{CHANGE}]}}', "tasks_history", task_id=8),
            page(3, '{"result":[{"ID":2}]},"x":1'),
            page(4, '{"result":[{"ID":3,"OPPORTUNITY":01.50}]}'),
        ],
        dictionary_pages=[
            page(
                1,
                '{"result":{"UF_CRM_101":{"items":[{"ID":7,"VALUE":1.60}]}}}',
                "dim_custom_fields",
            )
        ],
        ad_pages=[
            make_ad_page(1, '{"data":[{"ad_name":2.50,"spend":1234567890123.123456}]}')
        ],
    )


def test_deals_preserve_high_precision_amounts_and_number_like_strings(spark, inputs):
    assert collect_rows(scan_deals(spark, inputs), "opportunity", "utm_source") == [
        ("1234567890123456.78", 'a ":1.50, [2.50]')
    ]
    fields_df = custom_fields_load(spark, inputs).filter(
        "field LIKE 'UF%' OR field = 'OPPORTUNITY'"
    )
    assert collect_rows(fields_df, "value") == [
        ("1234567890123456.78",),
        ('[0.0005,{"x":-1.10},1.5]',),
    ]


def test_spend_preserves_full_precision(spark, inputs):
    assert collect_rows(scan_social_insights(spark, inputs), "ad_name", "spend") == [
        ("2.50", Decimal("1234567890123.123456"))
    ]


def test_task_values_and_enum_items_preserve_original_number_format(spark, inputs):
    assert collect_rows(
        task_history_load(spark, inputs), "value_before", "value_after"
    ) == [("12345678.5", "0.0005")]
    assert collect_rows(enum_dimensions_refresh(spark, inputs), "id", "name") == [
        ("7", "1.60")
    ]


def test_json_body_with_trailing_content_is_quarantined(spark, inputs):
    assert collect_rows(crm_quarantine(spark, inputs), "page_id", "reason") == [
        (3, "invalid_json"),
        (4, "invalid_json"),
    ]


def test_resumable_load_row_count_matches_staging(spark, inputs, tmp_path):
    assert collect_rows(
        crm_load_resume(spark, inputs, output=tmp_path), "rows_loaded"
    ) == [(1,)]
    assert collect_rows(
        Run(spark, inputs, tmp_path).read(schemas.DEALS_STAGING), "id"
    ) == [(1,)]


def test_unparseable_registry_cell_is_reported_without_failing_job(spark, tmp_path):
    lines = [
        ",".join(schemas.CRM_ACCOUNTS.columns),
        "1,One,,12,soon,,",
        "2,Two,,13,2023-02-01,,",
    ]
    (tmp_path / "crm_accounts.csv").write_text("\n".join(lines))
    assert set(
        collect_rows(crm_worklist(spark, tmp_path, output=tmp_path), "project_id")
    ) == {("1",), ("2",)}
    problems_df = Run(spark, tmp_path, tmp_path).read(REGISTRY_PROBLEMS)
    assert collect_rows(problems_df, "project_id", "problem") == [
        ("1", "unreadable_cell")
    ]
