"""CRM feeds defined in a JSON specification file rather than in code.

::

    {"feeds": [{"name": "contacts", "load_mode": "delta", "change_field": "date_modify",
                "columns": {"id": "bigint", "post": "string", "date_modify": "timestamp_ntz"}}]}

``name``
    The name of the exported table. A delta feed also gets the staging table ``<name>_tmp``.
``load_mode``
    ``delta`` appends rows changed since the latest ``change_field``; ``replace`` overwrites a project's lookup data.
``columns``
    The record keys to load, lowercased, with their types: ``string``, ``int``, ``bigint``, ``decimal(p,s)``,
    ``date`` or ``timestamp_ntz``. Columns may be added later, but their types cannot change.
``pages``, ``record_path``, ``endpoint``, ``entity_type_id`` (optional)
    The feed name under which pages are landed (default: ``name``), the path to the records in a response body
    (default: ``result``), and the endpoint and entity type to fetch. Pages of a built-in feed inherit its defaults.
``key`` (optional)
    The deduplication key of a delta feed's final table, which keeps the latest row per project and key. Defaults to
    ``["id"]`` if that column exists. An empty list keeps every distinct row.
``read_from`` (optional)
    Maps column names to record keys where they differ, such as ``{"job_position": "position"}``.
"""

import re
from collections.abc import Collection, Iterator

from leadloom import catalog, feeds, schemas
from leadloom.feeds import Feed
from leadloom.run import Run
from leadloom.schemas import (
    LOAD_ORDER_SCHEMA,
    LOAD_TIME_SCHEMA,
    PROJECT_SCHEMA,
    TableSpec,
)
from leadloom.sinks.folders import Location
from leadloom.sinks.tables import read_stored_spec

_NAME_PATTERN = r"[a-z][a-z0-9_]*"
_PATH_PATTERN = r"(?!(next|total)\b)[A-Za-z]\w*(\.[A-Za-z]\w*)*"
_TYPE_PATTERN = r"STRING|INT|BIGINT|DATE|TIMESTAMP_NTZ|DECIMAL\((?P<digits>[1-9]\d?),(?P<scale>\d\d?)\)"

_REQUIRED_SETTINGS = {"name": str, "load_mode": str, "columns": dict}
_SETTING_TYPES = _REQUIRED_SETTINGS | dict.fromkeys(
    ["pages", "record_path", "endpoint", "change_field"], str
)
_SETTING_TYPES |= {"entity_type_id": int, "key": list, "read_from": dict}

# Internal columns added during a load, and SQL keywords that cannot be used as column names.
_RESERVED_COLUMNS = frozenset(
    "bad_columns commit failed_body failure feed folder ingest_seq insert_date is_replaced mark page_id position "
    "project_id raw reason record row_count "
    "all case distinct false from interval not null true when".split()
)


class InvalidSpecification(ValueError):
    """Raised for an invalid specification file. ``problems`` lists all validation errors."""

    def __init__(self, path: str, problems: list[str]):
        super().__init__(
            f"{path} cannot be loaded:"
            + "".join(f"\n  {problem}" for problem in problems)
        )
        self.problems = problems


def read_feeds(run: Run, path: str, taken: Collection[str] = ()) -> dict[str, Feed]:
    """Return a specification's feeds by name. Raise if any entry is invalid or conflicts with an existing table."""
    try:
        entries = Location(run.spark, str(path)).read_json()["feeds"]
        if not entries or not all(isinstance(entry, dict) for entry in entries):
            raise TypeError
    except (KeyError, TypeError, ValueError) as error:
        raise InvalidSpecification(
            path, ['it is no JSON object with a list of objects as its "feeds"']
        ) from error

    builtin_tables = (
        spec.name
        for feed in feeds.ALL_FEEDS
        for spec in (feed.table, feed.final)
        if spec
    )
    taken = {
        *taken,
        *builtin_tables,
        *catalog.CORE_NAMES,
        *schemas.PAGE_TABLE_NAMES,
        schemas.QUARANTINE.name,
    }
    feeds_by_name, problems = {}, []
    for number, entry in enumerate(entries, 1):
        entry_errors = list(_find_structure_errors(entry)) or list(
            _find_semantic_errors(entry)
        )
        if not entry_errors:
            feeds_by_name[entry["name"]] = feed = _build_feed(entry)
            tables = [spec for spec in (feed.table, feed.final) if spec]
            entry_errors = [
                message
                for spec in tables
                for message in _find_table_conflicts(run, spec, taken)
            ]
            taken.update(spec.name for spec in tables)
        problems += [
            f"feed {number} ({entry.get('name')}): {message}"
            for message in entry_errors
        ]
    if problems:
        raise InvalidSpecification(path, problems)
    return feeds_by_name


def _find_structure_errors(entry: dict) -> Iterator[str]:
    yield from (
        f"{setting} is missing"
        for setting in _REQUIRED_SETTINGS
        if not entry.get(setting)
    )
    for setting, value in entry.items():
        elements = (
            value.values()
            if isinstance(value, dict)
            else value if isinstance(value, list) else []
        )
        if setting not in _SETTING_TYPES:
            yield f"there is no setting {setting}"
        elif type(value) is not _SETTING_TYPES[setting] or not all(
            isinstance(element, str) for element in elements
        ):
            yield f"{setting} cannot be {value!r}"


def _find_semantic_errors(entry: dict) -> Iterator[str]:
    columns = _normalise_column_types(entry)
    for name in (entry["name"], *columns):
        if not re.fullmatch(_NAME_PATTERN, name):
            yield f"the name {name!r} is not made of small letters, digits and '_'"
    for name in sorted(_RESERVED_COLUMNS & set(columns)):
        yield f"no column may be called {name}; give it another name and its key in read_from"
    for name, data_type in columns.items():
        match = re.fullmatch(_TYPE_PATTERN, data_type)
        if not match or (
            match["digits"] and not int(match["scale"]) <= int(match["digits"]) <= 38
        ):
            yield f"{name} cannot be read as {data_type.lower()}"
    for name in sorted(
        {*entry.get("key", ()), *entry.get("read_from", ())} - set(columns)
    ):
        yield f"{name} is not among the columns"
    if not re.fullmatch(_PATH_PATTERN, entry.get("record_path", "result"), re.ASCII):
        yield f"{entry['record_path']!r} is no record path"
    if entry["load_mode"] not in ("delta", "replace"):
        yield "load_mode is delta or replace"
    elif (
        entry["load_mode"] == "delta"
        and columns.get(entry.get("change_field")) != schemas.TIME
    ):
        yield "a delta feed needs a change_field among its timestamp_ntz columns"
    elif entry["load_mode"] == "replace" and entry.keys() & {"change_field", "key"}:
        yield "a dictionary has neither change_field nor key"


def _find_table_conflicts(
    run: Run, spec: TableSpec, taken: Collection[str]
) -> Iterator[str]:
    folder = run.store.folder(spec.name)
    stored_spec = read_stored_spec(folder)
    if spec.name in taken or (
        folder.commits() and not (stored_spec and stored_spec.is_specified)
    ):
        yield f"there is another table {spec.name}"
    elif stored_spec:
        type_mismatches = (
            name
            for name, data_type in stored_spec.columns.items()
            if spec.columns.get(name, data_type) != data_type
        )
        yield from (
            f"{spec.name} has stored {name} as {stored_spec.columns[name].lower()}"
            for name in type_mismatches
        )


def _normalise_column_types(entry: dict) -> schemas.Schema:
    return {
        name: data_type.upper().replace(" ", "")
        for name, data_type in entry["columns"].items()
    }


def _build_feed(entry: dict) -> Feed:
    name = entry["name"]
    columns = _normalise_column_types(entry) | PROJECT_SCHEMA
    source_feed = entry.get("pages", entry["name"])
    defaults = next(
        (vars(feed) for feed in feeds.ALL_FEEDS if feed.name == source_feed),
        {"record_path": "result"},
    )
    source_options = {
        setting: (defaults | entry).get(setting)
        for setting in ("endpoint", "record_path", "entity_type_id")
    }
    source_options["read_from"] = {
        column: key.lower() for column, key in entry.get("read_from", {}).items()
    }
    if entry["load_mode"] == "replace":
        return Feed(
            source_feed,
            load_mode="replace",
            table=TableSpec(name, columns | LOAD_TIME_SCHEMA, is_specified=True),
            **source_options,
        )
    return Feed(
        source_feed,
        load_mode="delta",
        table=schemas.staging(
            f"{name}_tmp",
            LOAD_ORDER_SCHEMA | columns,
            entry["change_field"],
            is_specified=True,
        ),
        final=TableSpec(name, columns, is_specified=True),
        change_time=entry["change_field"],
        key=tuple(entry.get("key", ["id"] if "id" in columns else [])),
        **source_options,
    )
