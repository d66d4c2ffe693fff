"""Tests for source parsing. The malformed responses and the access token are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from leadloom import feeds, schemas
from leadloom.sources.crm_records import crm_records, unpivot_record
from leadloom.sources.inputs import read_input
from leadloom.sources.registry import get_registered_projects, registry_problems
from tests.helpers import make_df, page, project, collect_rows


def deal_records(spark, *pages):
    return crm_records(make_df(spark, schemas.CRM_PAGES.columns, pages), feeds.DEALS)


def test_every_page_and_record_is_accounted_for(spark):
    records_df = deal_records(
        spark,
        page(
            1,
            {
                "result": [
                    {"ID": "1"},
                    None,
                    {"ID": "x", "DATE_MODIFY": "soon"},
                    '{"ID":"2"}',
                ]
            },
        ),
        page(2, {"result": []}),
        page(3, {"result": []}, status=None),
        page(4, '{"result":[{"ID":"1"}],"tot'),
        page(5, '{"error":"BUSY"}'),
    )
    assert collect_rows(
        records_df, "page_id", "position", "reason", "bad_columns", "raw"
    ) == [
        (1, 0, None, None, None),
        (1, 1, "not_object", None, "null"),
        (1, 2, "bad_value", "date_modify,id", '{"ID":"x","DATE_MODIFY":"soon"}'),
        (1, 3, "not_object", None, r'"{\"ID\":\"2\"}"'),
        (2, -1, None, None, None),
        (3, -1, "http_status", None, '{"result": []}'),
        (4, -1, "invalid_json", None, '{"result":[{"ID":"1"}],"tot'),
        (5, -1, "no_records", None, '{"error":"BUSY"}'),
    ]


def test_case_insensitive_duplicate_keys_use_last_value_even_if_null(spark):
    body = '{"result":[{"id":"1","ID":"2"},{"ID":"3","Id":null},{"ID":"x","ID":"4"},{"Y":3}]}'
    assert collect_rows(deal_records(spark, page(1, body)), "position", "id") == [
        (0, 2),
        (1, None),
        (2, 4),
        (3, None),
    ]


def test_utc_offsets_are_dropped_and_non_string_values_become_compact_json(spark):
    record = {
        "DATE_MODIFY": "2024-01-02T03:04:05+06:00",
        "STAGE_ID": {"z": [1, "x"], "a": True},
        "OPPORTUNITY": 25000000.5,
    }
    records_df = deal_records(
        spark, page(1, {"result": [record | {"PROJECT_ID": "9"}]})
    )
    assert collect_rows(
        records_df, "date_modify", "stage_id", "opportunity", "project_id"
    ) == [(datetime(2024, 1, 2, 3, 4, 5), '{"z":[1,"x"],"a":true}', "25000000.5", "1")]


def test_pathological_json_does_not_affect_other_pages(spark):
    bodies = [
        '{"result":[{"ID":1,"X":' + "[" * 5000 + "]" * 5000 + "}]}",
        r'{"result":[{"ID":2,"STAGE_ID":"\u0000\ud83d","X":1e999,"":""}]}',
        '{"result":[{"ID":3,"STAGE_ID":"' + r"\"" * 500_000 + '"}]}',
    ]
    records_df = deal_records(
        spark, *(page(page_id, body) for page_id, body in enumerate(bodies))
    )
    assert collect_rows(records_df, "page_id", "id", "length(stage_id)", "reason") == [
        (0, None, None, "invalid_json"),
        (1, 2, 2, None),
        (2, 3, 500_000, None),
    ]


def test_unpivot_detects_json_types_and_flags_duplicate_keys(spark):
    records_df = make_df(
        spark,
        "n INT, record STRING",
        [(1, '{"a":"0","b":0,"a":{"k":1,"k":2},"c":null,"d":"[]"}'), (2, "{}")],
    )
    assert collect_rows(
        unpivot_record(records_df), "field", "value", "json_type", "is_overridden"
    ) == [
        ("a", "0", "string", True),
        ("a", '{"k":1,"k":2}', "object", False),
        ("b", "0", "number", False),
        ("c", None, "null", False),
        ("d", "[]", "string", False),
    ]


def test_conflicting_or_invalid_registry_rows_are_reported(spark):
    rows = [
        project("1"),
        project("1"),
        project("2"),
        project("2", url="x"),
        {"project_id": "3"},
        {"project_name": "Draft"},
    ]
    accounts_df = make_df(
        spark,
        schemas.CRM_ACCOUNTS.columns,
        [*rows, project("4", exception_tables="users, fact_deal")],
    )
    assert collect_rows(get_registered_projects(accounts_df), "project_id") == [
        ("1",),
        ("4",),
    ]
    assert collect_rows(registry_problems(accounts_df), "project_id", "problem") == [
        (None, "no_project_id"),
        ("2", "conflicting_rows"),
        ("2", "conflicting_rows"),
        ("3", "no_project_name"),
        ("4", "unknown_feed"),
    ]


def test_registry_csv_is_read_by_column_name_and_excludes_access_tokens(
    spark, tmp_path
):
    csv_text = 'project_name,access_token,source_name,source_id,account_id\n"A, ""B""",made-up,Social,,007\n'
    (tmp_path / "ad_accounts.csv").write_text(csv_text)
    assert collect_rows(read_input(spark, str(tmp_path), schemas.AD_ACCOUNTS)) == [
        (7, None, "Social", 'A, "B"')
    ]


def test_only_registries_and_input_directory_are_required(spark, tmp_path):
    assert read_input(spark, str(tmp_path), schemas.DEALS_STAGING).isEmpty()
    with pytest.raises(AnalysisException, match="crm_accounts"):
        read_input(spark, str(tmp_path), schemas.CRM_ACCOUNTS)
    with pytest.raises(FileNotFoundError):
        read_input(spark, str(tmp_path / "mistyped"), schemas.DEALS_STAGING)
