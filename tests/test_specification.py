"""Tests for feeds defined only in a specification file, using synthetic API pages."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from leadloom.catalog import register_store
from leadloom.plans.crm_run import crm_configured_run
from leadloom.plans.fetching import crm_fetch_to_export
from leadloom.sources.fetch import UNTHROTTLED_POLICY
from leadloom.specification import InvalidSpecification
from tests.helpers import append_input_file, page, project, collect_rows, write_inputs

CONTACTS_ENTRY = {
    "name": "contacts",
    "endpoint": "crm.contact.list",
    "record_path": "result.allContacts",
    "load_mode": "delta",
    "change_field": "updated",
    "key": ["code"],
    "columns": {"code": "string", "job": "string", "born": "date"}
    | {"credit": "decimal(6, 2)", "updated": "timestamp_ntz"},
    "read_from": {"job": "POSITION"},
}


@pytest.fixture
def specify(tmp_path):
    def write_spec(*entries: dict) -> str:
        (tmp_path / "feeds.json").write_text(json.dumps({"feeds": entries}))
        return str(tmp_path / "feeds.json")

    return write_spec


def contacts(*records: tuple) -> dict:
    api_records = [
        {"Code": code, "UPDATED": f"2023-06-{day}T00:00:00+03:00"} | extra_fields
        for code, day, extra_fields in records
    ]
    return {"result": {"allContacts": api_records}}


def test_configured_feed_uses_own_high_water_mark_and_allows_adding_columns(
    spark, tmp_path, specify
):
    input_dir = tmp_path / "inputs"
    store_dir = tmp_path / "store"
    write_inputs(
        input_dir,
        crm_accounts=[project("1"), project("2", exception_tables="contacts")],
    )
    extra_fields = {
        "POSITION": "Buyer",
        "born": "1990-02-03",
        "credit": 1.005,
        "order": "not yet kept",
    }
    initial_body = contacts(
        ("a", 10, {}),
        ("a", 12, extra_fields),
        ("b", 11, {"credit": "1234567"}),
        (None, 11, {}),
        ("c", 12, {}),
    )
    append_input_file(
        input_dir,
        "crm_pages",
        [
            page(1, initial_body, "contacts"),
            page(2, initial_body, "contacts", project_id="2"),
        ],
    )
    summary_df = crm_configured_run(
        spark, input_dir, [], specification=specify(CONTACTS_ENTRY), output=store_dir
    )
    assert collect_rows(summary_df, "project_id", "table_name", "row_count") == [
        ("1", "contacts", 2),
        ("2", "contacts", 0),
    ]

    new_columns = (
        "order status body value date user end select group key text count file".split()
    )
    extended_entry = CONTACTS_ENTRY | {
        "columns": CONTACTS_ENTRY["columns"] | dict.fromkeys(new_columns, "string")
    }
    append_input_file(
        input_dir,
        "crm_pages",
        [
            page(
                3,
                contacts(
                    ("old", 11, {}), ("c", 12, dict(zip(new_columns, new_columns)))
                ),
                "contacts",
            )
        ],
    )
    crm_configured_run(
        spark,
        input_dir,
        [],
        specification=specify(extended_entry),
        output=store_dir,
        run_time=datetime(2023, 7, 1),
    )
    reader_session = spark.newSession()
    register_store(reader_session, store_dir, "specified")
    assert collect_rows(
        reader_session.table("contacts").drop("updated", "project_id")
    ) == [
        ("a", "Buyer", date(1990, 2, 3), Decimal("1.01"), *[None] * len(new_columns)),
        ("c", None, None, None, *new_columns),
    ]
    assert collect_rows(reader_session.table("quarantine"), "feed", "bad_columns") == [
        ("contacts", "credit")
    ]

    changed_type_entry = CONTACTS_ENTRY | {
        "columns": CONTACTS_ENTRY["columns"] | {"born": "string"}
    }
    with pytest.raises(InvalidSpecification, match="has stored born as date"):
        crm_configured_run(
            spark,
            input_dir,
            [],
            specification=specify(changed_type_entry),
            output=store_dir,
        )


def test_configured_feeds_are_fetched_from_their_endpoints(spark, tmp_path, specify):
    input_dir = write_inputs(
        tmp_path / "inputs",
        crm_accounts=[project("1", start_date=datetime(2023, 6, 30))],
    )
    units_entry = {
        "name": "units",
        "endpoint": "crm.measure.list",
        "load_mode": "replace",
        "columns": {"symbol": "string"},
    }
    bodies = {
        "crm.contact.list": contacts(("a", 30, {})),
        "crm.measure.list": {"result": [{"SYMBOL": "kg"}] * 2},
    }

    def fake_client(request: dict, _) -> tuple:
        assert request["feed"] == "units" or "filter[>=UPDATED]" in request["params"]
        return 200, json.dumps(bodies[request["endpoint"]])

    summary_df = crm_fetch_to_export(
        spark,
        input_dir,
        lambda: fake_client,
        UNTHROTTLED_POLICY,
        [],
        specification=specify(CONTACTS_ENTRY, units_entry),
    )
    assert collect_rows(summary_df, "table_name", "calls", "row_count") == [
        ("contacts", 1, 1),
        ("units", 1, 2),
    ]


def test_all_validation_errors_are_reported_before_any_write(spark, tmp_path, specify):
    overrides_by_error = {
        "load_mode is delta or replace": {"load_mode": "merge"},
        "needs a change_field": {"change_field": "code"},
        "cannot be read as float": {
            "columns": CONTACTS_ENTRY["columns"] | {"size": "float"}
        },
        "cannot be read as decimal(2,3)": {
            "columns": CONTACTS_ENTRY["columns"] | {"size": "decimal(2,3)"}
        },
        "no column may be called position": {
            "columns": CONTACTS_ENTRY["columns"] | {"position": "int"}
        },
        "is not made of small letters": {"name": "../up"},
        "id is not among the columns": {"key": ["id"]},
        "is no record path": {"record_path": "result[0]"},
        "there is no setting colums": {"colums": {}},
        "columns cannot be": {"columns": ["id"]},
        "name is missing": {"name": ""},
        "neither change_field nor key": {"load_mode": "replace"},
        "there is another table quarantine": {"name": "quarantine"},
    }
    spec_path = specify(
        *(CONTACTS_ENTRY | override for override in overrides_by_error.values())
    )
    with pytest.raises(InvalidSpecification) as exc_info:
        crm_configured_run(
            spark, tmp_path, specification=spec_path, output=tmp_path / "store"
        )
    assert all(
        message in problem
        for message, problem in zip(
            overrides_by_error, exc_info.value.problems, strict=True
        )
    )
    for entries, message in [
        ([CONTACTS_ENTRY, CONTACTS_ENTRY], "another table contacts"),
        ([], "no JSON object with a list"),
    ]:
        with pytest.raises(InvalidSpecification, match=message):
            crm_configured_run(
                spark,
                tmp_path,
                specification=specify(*entries),
                output=tmp_path / "store",
            )
    assert not (tmp_path / "store").exists()
