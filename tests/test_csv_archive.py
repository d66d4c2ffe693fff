"""Tests comparing the archive import with Python's CSV reader. The malformed files are synthetic."""

import csv
import io
import re
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from leadloom import schemas
from leadloom.operators.groups import MIN_HOT_ROWS_CONF
from leadloom.plans.ad_history import REJECTED_LINES, ad_csv_import, ad_history_backfill
from leadloom.plans.ad_star import ad_dimension_publish
from leadloom.plans.scans import scan_history_text
from leadloom.run import Run
from leadloom.sources.csv_archive import LINE_COLUMNS
from tests.helpers import (
    AD_ACCOUNT,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    write_inputs,
)

CONTENTS = [
    'ad_id,ad_name,spend,extra\r\n1,"a, ""b""\r\nc",5e-05,x\r\n\r\n2.0, NA ,,\r\n3,back\\,1.0000005,"\\"',
    '"date",clicks,ad_name\n2022-01-05,-3,5" pipe\n2022-01-05,-3,5" pipe\n2022-02-30,1,x\n,,""\n1,2\n1,2,3,4\n \n',
    f'ad_name,impressions\nbig,{2**63}\nok,{2**63 - 1}\n"cut off,1\nswallowed,2\n',
    f'Ad_Id,ad_name\n1,"{"long, " * 20000}"\n',
    "ad_name" + ",x" * 20000 + '\n"' + 'a""' * 20000 + '"' + ',""' * 20000,
    "ad_id,ad_name\n",
    "",
]


def typed(cell: str, kind: str):
    if not cell or kind == schemas.TEXT:
        return cell or None
    if (
        kind == schemas.LONG
        and re.fullmatch(r"-?\d+(\.0)?", cell)
        and -(2**63) <= int(Decimal(cell)) < 2**63
    ):
        return int(Decimal(cell))
    if (
        kind == schemas.SPEND
        and re.fullmatch(r"-?[\d.]+([eE][-+]?\d+)?", cell)
        and abs(Decimal(cell)) < 10**13
    ):
        return Decimal(cell).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    if kind == schemas.DATE and len(cell) == 10:
        return date.fromisoformat(cell)
    raise ValueError(cell)


def reference_complete_lines(content: str):
    # Append a sentinel and drop the last record. A record with an unclosed quote absorbs it and is dropped instead.
    header, *lines = [
        line
        for line in csv.reader(io.StringIO(content + "\nmarker", newline=""))
        if line
    ]
    for line_no, line in enumerate(lines[:-1], start=1):
        if len(line) == len(header):
            yield line_no, [
                dict(zip(header, line)).get(name, "") for name in LINE_COLUMNS
            ]


def reference_typed_lines(content: str):
    for _, cells in reference_complete_lines(content):
        with suppress(ValueError, ArithmeticError):
            yield tuple(map(typed, cells, LINE_COLUMNS.values()))


@pytest.fixture
def damaged_dir(tmp_path):
    files = [
        {"file_id": n, "project_name": "A/B", "platform": "social", "content": text}
        for n, text in enumerate(CONTENTS)
    ]
    return write_inputs(tmp_path / "inputs", ad_history_files=files)


@pytest.mark.parametrize("data", ["damaged", "sample"])
def test_import_matches_python_csv_reader(spark, damaged_dir, data_root, data):
    data_dir = damaged_dir if data == "damaged" else data_root / "sf0.01"
    files = connect_duckdb(data_dir).sql("FROM ad_history_files").fetchall()
    expected = [
        (*metadata, *line)
        for *metadata, content in files
        for line in reference_typed_lines(content)
    ]
    assert_same_rows(collect_rows(ad_csv_import(spark, data_dir)), expected)
    expected_text = [
        (*metadata, line_no, *cells)
        for *metadata, content in files
        for line_no, cells in reference_complete_lines(content)
    ]
    assert_same_rows(collect_rows(scan_history_text(spark, data_dir)), expected_text)


def test_rejected_lines_are_stored_with_file_and_reason(spark, damaged_dir, tmp_path):
    ad_csv_import(spark, damaged_dir, output=tmp_path)
    assert collect_rows(
        Run(spark, damaged_dir, tmp_path).read(REJECTED_LINES),
        "file_id",
        "line_no",
        "reason",
        "raw",
    ) == [
        (1, 3, "bad_value", "2022-02-30,1,x"),
        (1, 5, "cell_count", "1,2"),
        (1, 6, "cell_count", "1,2,3,4"),
        (1, 7, "cell_count", " "),
        (2, 1, "bad_value", f"big,{2**63}"),
        (2, 3, "open_quote", '"cut off,1\nswallowed,2\n'),
    ]


def test_backfill_from_project_folders_fills_only_missing_days_and_preserves_keys(
    spark, tmp_path
):
    folder = tmp_path / "archive" / "A + B" / "social"
    folder.mkdir(parents=True)
    lines = [
        "account_id,source_id,ad_id,date",
        "1,1,9,2022-01-01",
        "1,1,9,2022-01-01",
        "1,1,8,2022-01-02",
        ",1,7,",
    ]
    (folder / "first.csv").write_text(
        "\n".join([*lines, "1,1,3,2022-01-01"]), encoding="utf-8-sig"
    )
    (folder / "second.csv").write_text(
        "date,ad_id,account_id,source_id\n2021-12-31,5,1,1\n"
    )
    existing_row = AD_ACCOUNT | {
        "project_name": "A + B",
        "ingest_seq": 40,
        "ad_id": 5,
        "date": date(2022, 1, 2),
    }
    inputs = write_inputs(tmp_path / "inputs", ad_history=[existing_row])

    for _ in range(2):
        history_df = ad_history_backfill(
            spark, inputs, str(tmp_path / "archive"), output=tmp_path
        )
        assert collect_rows(history_df, "ad_id", "day(date)") == [
            (3, 1),
            (5, 2),
            (5, 31),
            (9, 1),
        ]
    dimension_df = ad_dimension_publish(spark, inputs, output=tmp_path)
    assert collect_rows(dimension_df, "cons_ad_id", "ad_id") == [(0, 5), (1, 9), (2, 3)]


@pytest.mark.parametrize("is_split", [False, True])
def test_folder_import_handles_input_splits_and_orders_files_by_name(
    spark, tmp_path, is_split
):
    folder = tmp_path / "archive" / "A" / "social"
    folder.mkdir(parents=True)
    contents = [
        *CONTENTS[:3],
        "ad_id,ad_name\n"
        + "".join(f'{n},"a\n\n"",b\n""\n"\n{n},"\n","\n"\n' for n in range(60)),
    ]
    for index, content in enumerate(contents):
        (folder / f"{index}.csv").write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set(MIN_HOT_ROWS_CONF, "2" if is_split else "100000")
    expected = [
        (file_id, "A", "social", *line)
        for file_id, text in enumerate(contents, 1)
        for line in reference_typed_lines(text)
    ]
    assert_same_rows(
        collect_rows(ad_csv_import(session, tmp_path, str(tmp_path / "archive"))),
        expected,
    )


def test_backfill_maps_custom_source_names_and_records_rejected_lines(spark, tmp_path):
    files = [
        {
            "file_id": n,
            "project_name": "A",
            "platform": name,
            "content": "account_id,ad_id\n1,5\n,6\n",
        }
        for n, name in enumerate(["Feed", "radio"])
    ]
    inputs = write_inputs(tmp_path / "inputs", ad_history_files=files)
    history_df = ad_history_backfill(
        spark, inputs, output=tmp_path, source_names={"feed": "social"}
    )
    assert collect_rows(history_df, "platform", "ad_id") == [("social", 5)]
    assert collect_rows(
        Run(spark, inputs, tmp_path).read(REJECTED_LINES), "reason", "raw"
    ) == [
        ("no_account", ",6"),
        ("unknown_platform", ",6"),
        ("unknown_platform", "1,5"),
    ]
