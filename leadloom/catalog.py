"""Register a store's tables in the Spark catalog so they can be queried by name in SQL.

Each table is exposed as a view of the snapshot published by the last completed run, so in-progress and interrupted
runs are never visible. The views read the files in place, through external tables in a second database,
``<database>_files``. No data is copied, and dropping a view or an external table does not delete any files.

A run refreshes the views when it completes. The change is immediately visible to every session sharing its catalog:
all sessions in the same application and, with a metastore, those in other applications. Without a metastore, other
applications call ``register_store`` to pick up the latest completed run.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from leadloom import feeds, schemas
from leadloom.functions.sql import literal, is_in
from leadloom.schemas import TEXT, Schema, TableSpec, to_ddl
from leadloom.sinks.files import CSV_DIALECT
from leadloom.sinks.folders import APPEND, Location, OutputFolder
from leadloom.sinks.store import PublishedSnapshot, Store
from leadloom.sinks.tables import read_stored_spec
from leadloom.sources.inputs import CSV_OPTIONS, find_input, null_columns

DEFAULT_DATABASE = "leadloom"

# These tables are always registered. Any other table is registered by the first completed run that writes it.
_CORE_TABLES = tuple(
    spec for feed in feeds.CORE_FEEDS for spec in (feed.table, feed.final) if spec
)
_STAR_TABLES = {
    "dim_ad": schemas.DIM_AD_SCHEMA,
    "fact_marketing": schemas.FACT_MARKETING_SCHEMA,
}
CORE_NAMES = (
    *(spec.name for spec in _CORE_TABLES),
    schemas.AD_HISTORY.name,
    *_STAR_TABLES,
)


class _ViewSource(NamedTuple):
    """An external table's DDL, plus the projection and filter that a view applies to it."""

    definition: str
    cells: Mapping[str, str]
    condition: str = "true"


def register_store(
    spark: SparkSession, output: str, database: str = DEFAULT_DATABASE
) -> list[str]:
    """Register the tables under ``output`` as views in ``database``, make it current, and return the view names.

    If the store does not exist yet, its tables are empty. A database can belong to only one store.
    """
    if not re.fullmatch(r"[a-z][a-z0-9_]*", database):
        raise ValueError(
            f"a database's name holds only small letters, digits and '_', not {database!r}"
        )
    store = Store(spark, output)
    location_literal = literal(_catalog_location(store))
    for name in (database, f"{database}_files"):
        if spark.catalog.databaseExists(name) and not _is_store_database(store, name):
            raise ValueError(
                f"the database {name} is in use for something else than {output}"
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} COMMENT {location_literal} LOCATION {location_literal}"
        )
    snapshot = store.show(
        lambda current: current._replace(
            databases=sorted({*current.databases, database})
        )
    )
    view_names = _refresh_views(store, snapshot, database)
    spark.catalog.setCurrentDatabase(database)
    return view_names


def follow(store: Store, snapshot: PublishedSnapshot) -> None:
    """Refresh the views to match ``snapshot`` in each of the store's databases that exists in this catalog."""
    for database in snapshot.databases:
        if store.spark.catalog.databaseExists(database) and _is_store_database(
            store, database
        ):
            _refresh_views(store, snapshot, database)


def _catalog_location(store: Store) -> str:
    return Location(store.spark, f"{store.root}/_catalog").qualified()


def _is_store_database(store: Store, database: str) -> bool:
    return store.spark.catalog.getDatabase(database).description == _catalog_location(
        store
    )


def _refresh_views(
    store: Store, snapshot: PublishedSnapshot, database: str
) -> list[str]:
    """Create or update the views. Sessions cache file listings, so each new source gets a new external table."""
    spark = store.spark
    views = _build_view_definitions(store, snapshot)
    required_tables = set()
    existing_tables = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}_files").toLocalIterator()
    }
    for name, (columns, sources) in views.items():
        selects = []
        for source in sources:
            table = f"{name}_{hashlib.sha256(repr(source).encode()).hexdigest()[:12]}"
            required_tables.add(table)
            if table not in existing_tables:
                spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {database}_files.{table} {source.definition}"
                )
            column_exprs = dict.fromkeys(columns, "NULL") | source.cells
            projection = (
                f"try_cast({column_exprs[column]} AS {data_type}) AS `{column}`"
                for column, data_type in columns.items()
            )
            selects.append(
                f"SELECT {', '.join(projection)} FROM {database}_files.{table} WHERE {source.condition}"
            )
        ddl_command = (
            "ALTER" if spark.catalog.tableExists(f"{database}.{name}") else "CREATE"
        )
        query = (
            " UNION ALL ".join(selects) or f"SELECT {null_columns(columns)} WHERE false"
        )
        spark.sql(f"{ddl_command} VIEW {database}.{name} AS {query}")
    for table in existing_tables - required_tables:
        spark.sql(f"DROP TABLE IF EXISTS {database}_files.{table}")
    return sorted(views)


def _build_view_definitions(
    store: Store, snapshot: PublishedSnapshot
) -> dict[str, tuple[Schema, list[_ViewSource]]]:
    def get_folder(name: str) -> OutputFolder:
        return store.folder(name).at(snapshot.versions.get(name, 0))

    def get_sources(spec: TableSpec) -> list[_ViewSource]:
        return [
            *_input_sources(get_folder(spec.name), spec, snapshot.inputs),
            *_written(get_folder(spec.name), spec),
        ]

    specs = [
        *filter(
            None, (read_stored_spec(get_folder(name)) for name in snapshot.versions)
        ),
        *_CORE_TABLES,
    ]
    views = {
        spec.name: (spec.columns, get_sources(spec)) for spec in specs if spec.is_named
    }

    history_sources = []
    for platform in feeds.PLATFORMS:
        spec = (
            platform.history
            if snapshot.versions.get(platform.history.name)
            else schemas.AD_HISTORY
        )
        platform_filter = f"platform = {literal(platform.name)}"
        history_sources += [
            source._replace(condition=f"{source.condition} AND {platform_filter}")
            for source in get_sources(spec)
        ]
    views[schemas.AD_HISTORY.name] = schemas.AD_HISTORY.columns, history_sources

    for name, columns in _STAR_TABLES.items():
        star_sources = [
            source
            for ad_platform in feeds.PLATFORMS
            for source in _star_schema_sources(
                get_folder(ad_platform.star_folder), name, ad_platform.name
            )
        ]
        views[name] = columns | {"platform": TEXT}, star_sources
    return views


def _input_sources(
    folder: OutputFolder, spec: TableSpec, input_dir: str | None
) -> Iterator[_ViewSource]:
    is_replaced = any(commit.mode != APPEND for commit in folder.commits())
    if (
        input_dir
        and not is_replaced
        and (location := find_input(folder.spark, input_dir, spec))
    ):
        is_csv = location.path.endswith(".csv")
        definition = (
            _external_table_ddl(location, {}, "csv", CSV_OPTIONS)
            if is_csv
            else _external_table_ddl(location, spec.columns)
        )
        files_hash = hashlib.sha256(repr(location.files()).encode()).hexdigest()
        yield _ViewSource(
            f"{definition} COMMENT 'files {files_hash}'",
            _identity_projection(spec.columns),
        )


def _written(folder: OutputFolder, spec: TableSpec) -> Iterator[_ViewSource]:
    """Yield a source for this version's directories. They are partitions of the table root, so Spark prunes all others."""
    paths = [path.removeprefix(f"{folder.path}/") for path in folder.current_paths()]
    if paths:
        partition_columns = [
            segment.partition("=")[0] for segment in paths[0].split("/")
        ]
        path_segments_sql = ", ".join(
            f"concat('{column}=', `{column}`)" for column in partition_columns
        )
        definition = _external_table_ddl(
            Location(folder.spark, folder.path),
            spec.columns | dict.fromkeys(partition_columns, TEXT),
        )
        yield _ViewSource(
            definition,
            _identity_projection(spec.columns),
            is_in(f"concat_ws('/', {path_segments_sql})", paths),
        )


def _star_schema_sources(
    folder: OutputFolder, name: str, platform: str
) -> Iterator[_ViewSource]:
    for commit in folder.current():
        metadata = folder.facts(commit)
        location = Location(folder.spark, f"{commit.path}/{name}")
        columns, options = metadata["columns"][name], {}
        if metadata["file_format"] == "csv":
            columns = columns | {"project": TEXT}
            options = CSV_DIALECT | {"multiLine": "true"}
        projection = _identity_projection(columns) | {
            "project_name": "coalesce(project_name, '')",
            "platform": literal(platform),
        }
        yield _ViewSource(
            _external_table_ddl(location, columns, metadata["file_format"], options),
            projection,
        )


def _identity_projection(columns: Schema) -> dict[str, str]:
    return {name: f"`{name}`" for name in columns}


def _external_table_ddl(
    location: Location,
    columns: Schema,
    file_format: str = "parquet",
    options: Mapping | None = None,
) -> str:
    options_sql = ", ".join(
        f"{name} {literal(value)}" for name, value in (options or {}).items()
    )
    clauses = [
        f"({to_ddl(columns)})" if columns else "",
        f"USING {file_format}",
        f"OPTIONS ({options_sql})" if options_sql else "",
    ]
    return " ".join([*clauses, f"LOCATION {literal(location.qualified())}"])
