"""Parse CRM records, which have inconsistent key casing and values of any JSON type."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from leadloom.feeds import CUSTOM_FIELDS, TASK_CHANGES, TASKS, USERS, Feed
from leadloom.functions import json
from leadloom.functions.parsing import parse_day_first_timestamp
from leadloom.functions.sql import literal, is_in, struct
from leadloom.functions.text import join_non_null
from leadloom.schemas import TEXT, Schema
from leadloom.sources.pages import (
    Field,
    with_pushdown_barrier,
    open_pages,
    explode_records,
    parse_record_fields,
    typed_field,
    filter_well_formed,
)

CONTEXT_COLUMNS = ("page_id", "feed", "project_id")
_RECORD_MAP = json.parse("record", "MAP<STRING, STRING>")


def _last_key_index(name: str, among: str = "_names") -> str:
    """Return SQL for the index of the last key matching ``name`` (lowercased by default); out of bounds if absent."""
    return f"size(_keys) - int(array_position({among}, {literal(name)}))"


def _key(name: str) -> str:
    return f"get(_keys, {_last_key_index(name)})"


def _text(name: str) -> str:
    return f"get(_values, {_last_key_index(name)})"


def _case_sensitive_value(key: str) -> str:
    return f"get(_values, {_last_key_index(key, among='reverse(_keys)')})"


def column(name: str, kind: str, key: str | None = None) -> Field:
    """Build a typed ``Field`` from the lowercased ``key`` (``name`` by default). Timestamp offsets are dropped."""
    key = key or name
    text_expr = _text(key)
    if any(word in key for word in json.TIME_KEY_WORDS):
        truncated_expr = json.truncate_iso_timestamp(text_expr)
        text_expr = (
            f"IF({json.is_unquoted('record', _key(key), text_expr)}, {text_expr}, {truncated_expr})"
            if kind == TEXT
            else truncated_expr
        )
    return typed_field(name, text_expr, kind)


def columns(schema: Schema) -> dict[str, Field]:
    return {name: column(name, kind) for name, kind in schema.items()}


def parse_enum_ids(name: str) -> str:
    """Return SQL for the array of ids in an enum field, which holds either a single id or a list."""
    return f"array_compact(coalesce({json.list_items('record', _key(name), _text(name))}, array({_text(name)})))"


# The two list-valued columns that need custom parsing. The task link key is case-sensitive.
_LIST_COLUMNS = {
    TASKS.table.name: {
        "ufcrmtask": Field(
            json.list_items("record", "'ufCrmTask'", _case_sensitive_value("ufCrmTask"))
        )
    },
    USERS.table.name: {
        "uf_department": Field(
            join_non_null(
                json.list_items(
                    "record", _key("uf_department"), _text("uf_department")
                ),
                ",",
            )
        )
    },
}


def _explode_feed_records(
    pages: DataFrame, feeds: Sequence[Feed], context: Sequence[str]
) -> DataFrame:
    paths = {feed.name: feed.record_path for feed in feeds}
    return explode_records(
        open_pages(pages.filter(is_in("feed", paths)), paths), context
    )


def _with_keys_and_values(records: DataFrame) -> DataFrame:
    """Add arrays of each record's keys, values and lowercased keys, the latter reversed so the last duplicate wins."""
    map_expr = f"IF({json.is_object('record')}, {_RECORD_MAP}, NULL)"
    return records.selectExpr("*", f"{map_expr} AS _members").selectExpr(
        "* EXCEPT (_members)",
        "map_keys(_members) AS _keys",
        f"{json.field_values_as_text('record', '_members')} AS _values",
        "reverse(transform(map_keys(_members), key -> lower(key))) AS _names",
    )


def crm_records(
    pages: DataFrame,
    feed: Feed,
    fields: Mapping[str, Field] | None = None,
    context: Sequence[str] = CONTEXT_COLUMNS,
) -> DataFrame:
    """Parse and validate a feed's records, using ``fields`` if given and the feed's own columns otherwise."""
    if fields is None:
        fields = {
            name: column(name, kind, feed.read_from.get(name))
            for name, kind in feed.fields.items()
        }
        fields |= _LIST_COLUMNS.get(feed.table.name, {})
    return parse_record_fields(
        _with_keys_and_values(_explode_feed_records(pages, [feed], context)),
        context,
        fields,
    )


def find_crm_rejects(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Find the failed pages and malformed records of several feeds in a single pass over the pages."""
    non_text_schema = {
        name: kind
        for feed in feeds
        for name, kind in feed.fields.items()
        if kind != TEXT
    }
    fields = {}
    for name, field in columns(non_text_schema).items():
        feed_predicate = is_in(
            "feed", (feed.name for feed in feeds if feed.fields.get(name, TEXT) != TEXT)
        )
        fields[name] = Field(field.value, f"{feed_predicate} AND {field.unreadable}")
    validated_df = parse_record_fields(
        _with_keys_and_values(_explode_feed_records(pages, feeds, CONTEXT_COLUMNS)),
        CONTEXT_COLUMNS,
        fields,
    )
    return validated_df.filter("reason IS NOT NULL").drop(*fields)


def parse_task_change_records(pages: DataFrame) -> DataFrame:
    """Parse and validate task history records. Keys are case-sensitive, and a valid timestamp is required."""
    context = (*CONTEXT_COLUMNS, "task_id")
    schema = "createdDate STRING, field STRING, value STRUCT<from: STRING, to: STRING>"
    records = _explode_feed_records(pages, [TASK_CHANGES], context).selectExpr(
        "*", f"{json.parse('record', schema)} AS _change"
    )
    fields = {
        "created_date": Field(
            parse_day_first_timestamp("_change.createdDate"), "created_date IS NULL"
        ),
        "field_name": Field(json.restore_decimals("_change.field")),
        "value_before": Field(json.restore_decimals("_change.value.from")),
        "value_after": Field(json.restore_decimals("_change.value.to")),
    }
    return parse_record_fields(records, context, fields)


def field_metadata_records(pages: DataFrame) -> DataFrame:
    """Parse custom-field pages into one validated record per field, with ``uf_id`` and its ``items``, if any."""
    records = _explode_feed_records(pages, [CUSTOM_FIELDS], CONTEXT_COLUMNS).selectExpr(
        "*", "from_json(record, 'key STRING, value STRING') AS _member"
    )
    array_expr = f"transform({json.parse('_member.value', 'items ARRAY<STRING>')}.items, item -> {json.restore_decimals('item')})"
    items_expr = f"IF({json.is_object('_member.value')}, {array_expr}, NULL)"
    return parse_record_fields(
        records,
        CONTEXT_COLUMNS,
        {"uf_id": Field("_member.key"), "items": Field(items_expr)},
    )


def parse_enum_items(metadata_df: DataFrame) -> DataFrame:
    """Explode enum fields into one row per item, with ``project_id``, ``uf_id``, ``id`` and ``name``."""
    item_expr = f"IF({json.is_object('item')}, {json.parse('item', 'ID STRING, VALUE STRING')}, NULL)"
    return (
        filter_well_formed(metadata_df)
        .selectExpr("project_id", "uf_id", "explode(items) AS item")
        .selectExpr(
            "project_id", "uf_id", f"{with_pushdown_barrier(item_expr)} AS (id, name)"
        )
        .selectExpr(
            "project_id",
            "uf_id",
            f"{json.restore_decimals('id')} AS id",
            f"{json.restore_decimals('name')} AS name",
        )
    )


def extract_raw_objects(
    pages: DataFrame, feeds: Sequence[Feed], context: Sequence[str]
) -> DataFrame:
    """Return the raw text of every ``record`` that is a JSON object, valid or not, with its page's ``context``."""
    return (
        _explode_feed_records(pages, feeds, context)
        .filter(json.is_object("record"))
        .select(*context, "record")
    )


def unpivot_record(records: DataFrame) -> DataFrame:
    """Unpivot the JSON object in ``record`` into one row per top-level key, keeping the other columns.

    Adds ``field``, ``value`` (as text), ``json_type`` and ``is_overridden``, which is true if the
    same key (case-sensitive) appears again later in the record.
    """
    overridden_expr = """IF(size(array_distinct(_keys)) = size(_keys), array(),
        transform(_keys, (key, place) -> array_contains(slice(_keys, place + 2, size(_keys)), key)))"""
    output_struct = struct(
        f"{json.restore_decimals('_text')} AS value",
        f"{json.type_name('_typed')} AS json_type",
        "_again <=> true AS is_overridden",
    )
    return (
        records.selectExpr(
            "* EXCEPT (record)",
            f"{_RECORD_MAP} AS _members",
            "map_values(from_json(record, 'MAP<STRING, VARIANT>')) AS _types",
        )
        .selectExpr(
            "* EXCEPT (_members)",
            "map_keys(_members) AS _keys",
            "map_values(_members) AS _values",
        )
        .selectExpr(
            "* EXCEPT (_keys, _values, _types)",
            f"arrays_zip(_keys, _values, _types, {overridden_expr}) AS _all",
        )
        .selectExpr(
            "* EXCEPT (_all)", "inline_outer(_all) AS (field, _text, _typed, _again)"
        )
        .filter("field IS NOT NULL")
        .selectExpr(
            "* EXCEPT (_text, _typed, _again)", with_pushdown_barrier(output_struct)
        )
    )
