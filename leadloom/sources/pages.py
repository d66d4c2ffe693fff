"""Parse landed API responses into typed records using only built-in expressions.

Every feed is parsed in the same three steps: ``open_pages``, ``explode_records``, ``parse_record_fields``.
The result covers the entire input, so a single pass produces both the rows to load and the rows to quarantine:

* a well-formed record has a zero-based ``position`` and no ``reason``;
* a malformed record has the reason ``not_object`` or ``bad_value``, and its ``raw`` text;
* a failed page has position -1, the reason ``http_status``, ``invalid_json`` or ``no_records``,
  and its body as ``raw``;
* a valid but empty page has position -1 and no reason.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadloom.functions import json
from leadloom.functions.parsing import parse_api_value
from leadloom.functions.sql import literal, is_in, struct
from leadloom.schemas import TEXT
from leadloom.session import repartition_for_parsing

HTTP_OK = 200
WELL_FORMED = "position >= 0 AND reason IS NULL"

# True for exactly one row per valid page.
IS_VALID_PAGE = "position = 0 OR (position < 0 AND reason IS NULL)"


class Field(NamedTuple):
    """A column's parse expression (``value``) and an optional predicate that flags parse failures (``unreadable``)."""

    value: str
    unreadable: str | None = None


def typed_field(name: str, text_expr: str, data_type: str) -> Field:
    """Build a field parsed from a string expression. Null and empty strings are not parse failures."""
    return Field(
        parse_api_value(text_expr, data_type),
        None if data_type == TEXT else f"{name} IS NULL AND {text_expr} != ''",
    )


def _parse_body(record_path: str, record_type: str = "STRING") -> str:
    """Build SQL that parses the body down to its records. A path ending in ``.*`` selects an object's members."""
    *parents, leaf = record_path.removesuffix(".*").split(".")
    field_ddl = (
        f"{leaf}: MAP<STRING, {record_type}>"
        if record_path.endswith(".*")
        else f"{leaf}: ARRAY<{record_type}>"
    )
    for parent in reversed(parents):
        field_ddl = f"{parent}: STRUCT<{field_ddl}>"
    return json.parse_with_validity(
        "body", f"STRUCT<{field_ddl}, next: STRING, total: STRING>"
    )


def _extract_record_json(parsed_column: str, record_path: str) -> str:
    """Build SQL that extracts records as JSON strings. Each object member becomes a ``key``/``value`` record."""
    records = f"{parsed_column}.value.{record_path.removesuffix('.*')}"
    if record_path.endswith(".*"):
        member = struct(
            "member.key", f"{json.restore_decimals('member.value')} AS value"
        )
        return f"transform(map_entries({records}), member -> to_json({member}))"
    records = f"transform({records}, text -> {json.restore_decimals('text')})"
    # When parsed as STRING, a string containing JSON is indistinguishable from an object. The rare
    # pages that may contain one are reparsed as VARIANT to restore the quotes around such strings.
    variant_records = f"{_parse_body(record_path, 'VARIANT')}.value.{record_path}"
    requoted = f"""zip_with({records}, {variant_records},
        (text, typed) -> IF(schema_of_variant(typed) = 'STRING', to_json(typed), text))"""
    return f"""IF(contains(body, '"{{'), coalesce({requoted}, {records}), {records})"""


def open_pages(
    pages: DataFrame, record_paths: Mapping[str, str], feed_column: str = "feed"
) -> DataFrame:
    """Parse each body once using its feed's record path. Feeds not in ``record_paths`` default to ``result``.

    Adds ``records`` (JSON strings), ``next`` and ``total`` (as strings) and ``failure``, which is null
    for a valid page and otherwise holds the failure reason.
    """
    paths = sorted({"result", *record_paths.values()})
    parse_exprs, when_clauses = [], []
    for index, path in enumerate(paths):
        uses_path = is_in(
            feed_column, (feed for feed in record_paths if record_paths[feed] == path)
        )
        if path == "result":
            uses_path = "NOT " + is_in(
                feed_column,
                (feed for feed in record_paths if record_paths[feed] != path),
            )
        alias = f"_parsed_{index}"
        parse_exprs.append(
            f"IF(status = {HTTP_OK} AND {uses_path}, {_parse_body(path)}, NULL) AS {alias}"
        )
        payload = struct(
            f"{_extract_record_json(alias, path)} AS records",
            f"{alias}.value.next",
            f"{alias}.value.total",
        )
        when_clauses.append(f"WHEN {alias}.whole THEN {payload}")
    failure = f"""CASE
        WHEN NOT status <=> {HTTP_OK} THEN 'http_status'
        WHEN records IS NULL THEN IF({json.is_valid("body")}, 'no_records', 'invalid_json') END"""
    temp_columns = ", ".join(f"_parsed_{index}" for index in range(len(paths)))
    return (
        repartition_for_parsing(pages)
        .selectExpr("*", *parse_exprs)
        .selectExpr(
            f"* EXCEPT ({temp_columns})",
            with_pushdown_barrier(f"CASE {' '.join(when_clauses)} END"),
        )
        .selectExpr("*", f"{failure} AS failure")
    )


def with_pushdown_barrier(fields: str) -> str:
    """Expand a struct's fields into columns while blocking predicate pushdown.

    A filter pushed through a plain projection gets its own copy of every expression it references,
    which here would reparse the same JSON for each condition.
    """
    return f"inline(array({fields}))"


def explode_records(
    parsed_pages: DataFrame, context_columns: Sequence[str]
) -> DataFrame:
    """Return one row per record, plus one per page without records, keeping the page's ``context_columns``."""
    return parsed_pages.selectExpr(
        *context_columns,
        "failure",
        "IF(failure IS NULL, NULL, body) AS failed_body",
        "records",
    ).selectExpr(
        *context_columns,
        "failure",
        "failed_body",
        "posexplode_outer(records) AS (position, record)",
    )


def parse_record_fields(
    records: DataFrame, context_columns: Sequence[str], fields: Mapping[str, Field]
) -> DataFrame:
    """Parse and validate ``fields`` from exploded records, adding ``reason``, ``bad_columns`` and ``raw``."""
    checks = [
        f"IF({fields[name].unreadable}, {literal(name)}, NULL)"
        for name in sorted(fields)
        if fields[name].unreadable
    ]
    bad_columns = f"IF({json.is_object('record')}, concat_ws(',', {', '.join(checks or ['NULL'])}), '')"
    reason = f"""CASE
        WHEN position IS NULL THEN failure
        WHEN NOT {json.is_object("record")} THEN 'not_object'
        WHEN bad_columns != '' THEN 'bad_value' END"""
    output_struct = struct(
        *fields,
        f"{reason} AS reason",
        "nullif(bad_columns, '') AS bad_columns",
        f"IF({reason} IS NULL, NULL, IF(position IS NULL, failed_body, coalesce(record, 'null'))) AS raw",
    )
    return (
        records.selectExpr(
            "*", *(f"{field.value} AS {name}" for name, field in fields.items())
        )
        .selectExpr("*", f"{bad_columns} AS bad_columns")
        .selectExpr(
            *context_columns,
            "coalesce(position, -1) AS position",
            with_pushdown_barrier(output_struct),
        )
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    return records.filter(WELL_FORMED).drop("reason", "bad_columns", "raw")
