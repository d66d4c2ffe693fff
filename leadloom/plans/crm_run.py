"""CRM pipeline for all projects: load, rebuild, export, and record the export in a manifest.

The manifest is the plain Parquet directory ``<output>/export_manifest``. Each run appends one file once its export
is complete, with one row per registered project and table listing the ``files``. Consumers find the latest export
in the rows with the highest ``export_no``. A run that changes no table lists the same files again.
"""

import zlib
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed
from leadloom.functions.sql import literal, literal_rows, aliased_columns, is_in, struct
from leadloom.plans import crm_loads
from leadloom.plans.crm_export import EXPORTS_DIR, export_tables, read_export
from leadloom.plans.crm_tables import DEFAULT_VERSION_RULE, rebuild_final_table
from leadloom.plans.dictionaries import refresh_dictionary, refresh_enum_dimensions
from leadloom.run import Run
from leadloom.schemas import (
    INT,
    LOAD_TIME_SCHEMA,
    LONG,
    TEXT,
    TIME,
    Schema,
    TableSpec,
    to_ddl,
)
from leadloom.session import run_concurrently
from leadloom.sinks.folders import Location
from leadloom.sources.inputs import no_rows, read_input
from leadloom.sources.registry import get_registered_projects
from leadloom.specification import read_feeds

MANIFEST_NAME = "export_manifest"
PAGE_TABLES = (schemas.CRM_PAGES, schemas.DICTIONARY_PAGES)

TABLE_KEY = ["project_id", "table_name"]
TABLE_STATS_SCHEMA = {
    "row_count": LONG,
    "distinct_ids": LONG,
    "newest_change": TIME,
    "rows_loaded": LONG,
}
_CHANGE_COLUMNS = ("previous_rows", "rows_added", "rows_removed", "staged_rows")
_MANIFEST_COLUMNS = (
    {
        "export_no": INT,
        "run": TEXT,
        "path": TEXT,
        "project_id": TEXT,
        "table_name": TEXT,
        "folder": TEXT,
    }
    | {"files": "ARRAY<STRING>"}
    | TABLE_STATS_SCHEMA
    | dict.fromkeys(_CHANGE_COLUMNS, LONG)
)


@dataclass(frozen=True)
class LoadConfig:
    """Load settings for a run: table ``names``, version ``rule``, and whether dictionaries are read from all pages."""

    names: Collection[str]
    rule: str = DEFAULT_VERSION_RULE
    from_all_pages: bool = False


@dataclass(frozen=True)
class ExportTable:
    """Definition of an exported table: its schema, update function, source feed and staging table."""

    columns: Schema
    update: Callable[[Run, LoadConfig], DataFrame]
    feed: Feed
    staging: TableSpec | None = None
    change_time: str | None = None
    id_column: str = "id"


def build_feed_export(feed: Feed) -> ExportTable:
    """Build the export definition for an incremental or dictionary feed."""

    def load(run: Run, config: LoadConfig) -> DataFrame:
        staging = crm_loads.load_delta(run, feed)
        return (
            rebuild_final_table(run, feed, config.rule) if feed.final else staging
        ).read()

    def refresh(run: Run, config: LoadConfig) -> DataFrame:
        if feed == feeds.CUSTOM_FIELDS:
            return refresh_enum_dimensions(run).read()
        return refresh_dictionary(run, feed, config.from_all_pages).read()

    if feed.load_mode == "replace":
        return ExportTable(feed.table.columns, refresh, feed)
    return ExportTable(
        (feed.final or feed.table).columns, load, feed, feed.table, feed.change_time
    )


def _build_attribute_export(feed: Feed) -> ExportTable:
    def load(run: Run, config: LoadConfig) -> DataFrame:
        return crm_loads.load_attributes(
            run, feed, quarantines=feed.name not in config.names
        ).read()

    spec = crm_loads.ATTRIBUTE_TABLES[feed.name]
    return ExportTable(spec.columns, load, feed, spec, feed.change_time)


def _load_distinct_task_changes(run: Run, _: LoadConfig) -> DataFrame:
    return crm_loads.load_task_changes(run).read().distinct()


EXPORT_TABLES = {
    feed.name: build_feed_export(feed)
    for feed in feeds.ALL_FEEDS
    if feed != feeds.TASK_CHANGES
} | {
    "tasks_history": ExportTable(
        schemas.TASK_CHANGE_SCHEMA,
        _load_distinct_task_changes,
        feeds.TASK_CHANGES,
        schemas.TASK_HISTORY,
        "created_date",
        "task_id",
    ),
    "deals_custom_fields": _build_attribute_export(feeds.DEALS),
    "leads_custom_fields": _build_attribute_export(feeds.LEADS),
}
CORE_TABLES = tuple(feed.name for feed in feeds.CORE_FEEDS)
ALL_TABLES = tuple(EXPORT_TABLES)


def select_export_tables(
    run: Run, names: Sequence[str], specification: str | None = None
) -> dict[str, ExportTable]:
    """Return the named built-in tables plus every table defined in the ``specification`` file."""
    custom_feeds = (
        read_feeds(run, specification, taken=[*ALL_TABLES, EXPORTS_DIR, MANIFEST_NAME])
        if specification
        else {}
    )
    if not (names or custom_feeds) or set(names) - set(EXPORT_TABLES) - set(
        custom_feeds
    ):
        raise ValueError(f"list some of {', '.join(EXPORT_TABLES)}, not {names}")
    tables = {name: EXPORT_TABLES[name] for name in names if name in EXPORT_TABLES}
    return dict(
        sorted(
            (
                tables
                | {name: build_feed_export(feed) for name, feed in custom_feeds.items()}
            ).items()
        )
    )


def crm_full_run(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_VERSION_RULE, **options
) -> DataFrame:
    """Load changes and dictionaries, rebuild and export the final tables, and return export statistics.

    Returns one row per registered project and exported table: ``row_count``, ``distinct_ids`` and
    ``newest_change``, computed from the exported files, and the ``rows_loaded`` by this run. Restarting an
    interrupted run with the same output and run time is idempotent.
    """
    with Run(spark, data_dir, **options) as run:
        return load_and_export(
            run, select_export_tables(run, CORE_TABLES), rule
        ).select(*TABLE_KEY, *TABLE_STATS_SCHEMA)


def crm_configured_run(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ALL_TABLES,
    rule: str = DEFAULT_VERSION_RULE,
    specification: str | None = None,
    **options,
) -> DataFrame:
    """Load and export the listed feeds, which may include tasks, users and custom fields, in one run.

    Only the listed feeds and those in the ``specification`` file are processed; list order does not matter.
    Returns export statistics like ``crm_full_run``. When scheduled with the same input directory and output,
    each run processes only the pages that have arrived since the previous run.
    """
    with Run(spark, data_dir, **options) as run:
        manifest_df = load_and_export(
            run, select_export_tables(run, tables, specification), rule
        )
        return manifest_df.select(
            *TABLE_KEY, "row_count", "distinct_ids", "newest_change"
        )


def crm_export_manifest(
    spark: SparkSession,
    data_dir: str,
    days_before: Sequence[int] = (3,),
    rule: str = DEFAULT_VERSION_RULE,
    **options,
) -> DataFrame:
    """Backfill pages in successive runs and report what the last export changed.

    Each ``days_before`` offset from the run time gets a run that loads the pages fetched up to its cutoff. A final
    run at the run time loads the rest. Returns the latest manifest with, per project and table, the previous and
    current row counts, the rows added and removed (ignoring load time), and the staging row count.
    """
    options |= {"without_inputs": [spec.starts_from for spec in PAGE_TABLES]}
    final_run = Run(spark, data_dir, **options)
    run_times = sorted({final_run.time - timedelta(days) for days in (*days_before, 0)})
    landed_predicate = "false"
    for run_time in run_times:
        with final_run.at(run_time) as run:
            fetched_predicate = (
                "true"
                if run_time == run_times[-1]
                else f"fetched_at <= {literal(run.cutoff)}"
            )
            for spec in PAGE_TABLES:
                pages_df = read_input(spark, run.data_dir, spec).filter(
                    f"{fetched_predicate} AND NOT ({landed_predicate})"
                )
                run.table(spec).append(pages_df, run.label("landing"))
            # Read dictionaries from all pages, because a time cutoff can split one fetch across runs.
            tables = select_export_tables(run, CORE_TABLES)
            manifest_df, landed_predicate = (
                load_and_export(
                    run, tables, rule, with_changes=True, from_all_pages=True
                ),
                fetched_predicate,
            )
    return manifest_df.select(
        *TABLE_KEY, "folder", "previous_rows", "row_count", *_CHANGE_COLUMNS[1:]
    )


def read_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Read the manifest rows of all exports under an output directory."""
    path = f"{output}/{MANIFEST_NAME}"
    if not Location(spark, path).exists():
        return no_rows(spark, _MANIFEST_COLUMNS)
    return spark.read.schema(to_ddl(_MANIFEST_COLUMNS)).parquet(path)


def load_and_export(
    run: Run,
    tables: Mapping[str, ExportTable],
    rule: str,
    with_changes: bool = False,
    from_all_pages: bool = False,
) -> DataFrame:
    """Load and export the tables unless the manifest already records this run, and return the run's manifest rows.

    Statistics for an unchanged export are reused without rescanning it. ``with_changes`` diffs the export against
    the previous one, which shuffles a hash of every row in both.
    """
    names = sorted(tables)
    label = run.label(f"{rule}-{zlib.crc32(repr((names, with_changes)).encode()):08x}")
    manifest_df = read_manifest(run.spark, run.output)
    last_export_no, is_done, last_path = manifest_df.selectExpr(
        "coalesce(max(export_no), 0)",
        f"bool_or(run = {literal(label)})",
        "max_by(path, export_no)",
    ).first()
    if not is_done:
        updated_dfs = _update_tables(
            run, tables, LoadConfig(names, rule, from_all_pages)
        )
        path = export_tables(
            run,
            updated_dfs,
            [[name, *_get_table_fingerprint(run, tables[name])] for name in names],
        )
        if path == last_path:
            stats_df = _reuse_export_stats(
                run,
                manifest_df.filter(
                    f"export_no = {last_export_no} AND path = {literal(path)}"
                ),
                tables,
            )
        else:
            stats_df = _compute_export_stats(run, path, tables)
        if with_changes:
            stats_df = _add_change_counts(run, stats_df, path, tables, manifest_df)
        stats_df = stats_df.selectExpr(
            "*",
            f"{last_export_no + 1} AS export_no",
            f"{literal(label)} AS run",
            f"{literal(path)} AS path",
        )
        entry_df = no_rows(run.spark, _MANIFEST_COLUMNS).unionByName(
            stats_df, allowMissingColumns=True
        )
        # Write a single file so the entry appears atomically. It has only one row per project and table.
        entry_df.repartition(1).write.mode("append").parquet(
            f"{run.output}/{MANIFEST_NAME}"
        )
    return read_manifest(run.spark, run.output).filter(f"run = {literal(label)}")


def _update_tables(
    run: Run, tables: Mapping[str, ExportTable], config: LoadConfig
) -> dict[str, DataFrame]:
    """Update the tables concurrently, except task history, which runs last because it needs the open tasks."""
    updated_dfs = {}
    for is_last_phase in (False, True):
        phase_tables = [
            name
            for name in tables
            if (name == feeds.TASK_CHANGES.name) == is_last_phase
        ]
        updated_dfs |= zip(
            phase_tables,
            run_concurrently(
                run.spark,
                *(partial(tables[name].update, run, config) for name in phase_tables),
            ),
        )
    return updated_dfs


def _get_table_fingerprint(run: Run, table: ExportTable) -> list:
    """Return a fingerprint that changes whenever the table may need to be re-exported."""
    source_specs = filter(None, [table.staging or table.feed.table, table.feed.final])
    return [
        to_ddl(table.columns),
        run.staying(table.columns),
        *(run.stored(spec).state() for spec in source_specs),
    ]


def _compute_export_stats(
    run: Run, path: str, tables: Mapping[str, ExportTable]
) -> DataFrame:
    def read_exported_rows(name: str) -> DataFrame:
        table = tables[name]
        file_path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS _file"
        return read_export(
            run.spark, path, name, table.columns, [file_path_expr]
        ).selectExpr(
            "coalesce(project_id, '') AS project_id",
            f"{literal(name)} AS table_name",
            "_file AS file",
            f"{table.staging is None} AS is_loaded",
            f"CAST({table.id_column if table.id_column in table.columns else 'NULL'} AS STRING) AS id",
            f"CAST({table.change_time or 'NULL'} AS {TIME}) AS change_time",
        )

    def read_appended_rows(name: str, staging_spec: TableSpec) -> DataFrame:
        appended_df = run.table(staging_spec).written_by(
            crm_loads.get_load_label(run, staging_spec)
        )
        return appended_df.selectExpr(
            "project_id", literal(name), "NULL", "true", "NULL", "NULL"
        )

    rows_df = reduce(
        DataFrame.union,
        [
            *map(read_exported_rows, tables),
            *(
                read_appended_rows(*name_and_spec)
                for name_and_spec in _get_staging_specs(tables)
            ),
        ],
    )
    # Emit each row twice, keyed once by file and once by id, to avoid shuffling a file path with every id.
    stack_expr = "stack(2, NULL, file, is_loaded, change_time, id, NULL, false, NULL) AS (id, file, is_loaded, change_time)"
    partial_stats_df = (
        rows_df.selectExpr(*TABLE_KEY, stack_expr)
        .groupBy(*TABLE_KEY, "id", "file")
        .agg(
            *aliased_columns(
                exported="count(file)",
                loaded="count_if(is_loaded)",
                newest="max(change_time)",
            )
        )
    )
    stats_df = partial_stats_df.groupBy(*TABLE_KEY).agg(
        *aliased_columns(
            files="sort_array(collect_set(file))",
            row_count="sum(exported)",
            distinct_ids="count(id)",
            newest_change="max(newest)",
            rows_loaded="sum(loaded)",
        )
    )
    table_names_expr = (
        f"inline({literal_rows({'table_name': name} for name in tables)})"
    )
    expected_df = get_registered_projects(run.read(schemas.CRM_ACCOUNTS)).selectExpr(
        "project_id", "folder", table_names_expr
    )
    return expected_df.join(stats_df, TABLE_KEY, "left").fillna(0)


def _reuse_export_stats(
    run: Run, entry_df: DataFrame, tables: Mapping[str, ExportTable]
) -> DataFrame:
    """Derive the ``_compute_export_stats`` result for an unchanged export from its earlier manifest entry."""
    appended_dfs = [no_rows(run.spark, dict.fromkeys(TABLE_KEY, TEXT))]
    for name, staging_spec in _get_staging_specs(tables):
        appended_df = run.table(staging_spec).written_by(
            crm_loads.get_load_label(run, staging_spec)
        )
        appended_dfs += [appended_df.selectExpr("project_id", literal(name))]
    loaded_counts_df = reduce(DataFrame.union, appended_dfs).groupBy(*TABLE_KEY).count()
    has_staging = is_in("table_name", dict(_get_staging_specs(tables)))
    # Deduplicate because concurrent runs may have written entries with the same export number.
    return (
        entry_df.dropDuplicates(TABLE_KEY)
        .join(loaded_counts_df, TABLE_KEY, "left")
        .selectExpr(
            *TABLE_KEY,
            "folder",
            "CASE WHEN row_count > 0 THEN files WHEN count > 0 THEN array() END AS files",
            *schemas.omit(TABLE_STATS_SCHEMA, "rows_loaded"),
            f"IF({has_staging}, coalesce(count, 0), row_count) AS rows_loaded",
        )
    )


def _add_change_counts(
    run: Run,
    stats_df: DataFrame,
    path: str,
    tables: Mapping[str, ExportTable],
    manifest_df: DataFrame,
) -> DataFrame:
    """Add change counts by diffing each table, as a multiset of rows, against its latest export in ``manifest_df``."""
    exports_by_table = manifest_df.filter(is_in("table_name", tables)).groupBy(
        "table_name"
    )
    previous_paths = dict(
        exports_by_table.agg(*aliased_columns(path="max_by(path, export_no)")).take(
            len(tables)
        )
    )

    def read_row_hashes(root: str, name: str, is_new: bool) -> DataFrame:
        """Read an export as row hashes, skipping the hashing unless there are two different exports to compare."""
        columns = tables[name].columns
        hash_expr = f"unhex(sha2(to_json({struct(*schemas.omit(columns, *LOAD_TIME_SCHEMA))}), 256))"
        return read_export(run.spark, root, name, columns).selectExpr(
            "coalesce(project_id, '') AS project_id",
            f"{literal(name)} AS table_name",
            f"{hash_expr if previous_paths.get(name, path) != path else 'binary(NULL)'} AS row",
            f"{is_new} AS is_new",
        )

    hash_dfs = [read_row_hashes(path, name, True) for name in tables] + [
        read_row_hashes(root, name, False) for name, root in previous_paths.items()
    ]
    rows_by_hash = reduce(DataFrame.union, hash_dfs).groupBy(*TABLE_KEY, "row")
    changes_df = (
        rows_by_hash.agg(
            *aliased_columns(old="count_if(NOT is_new)", new="count_if(is_new)")
        )
        .groupBy(*TABLE_KEY)
        .agg(
            *aliased_columns(
                previous_rows="sum(old)",
                rows_added="sum(greatest(new - old, 0))",
                rows_removed="sum(greatest(old - new, 0))",
            )
        )
    )
    projects_df = get_registered_projects(run.read(schemas.CRM_ACCOUNTS))
    staged_dfs = [
        no_rows(run.spark, {"project_id": TEXT, "table_name": TEXT, "count": LONG})
    ]
    for name, staging_spec in _get_staging_specs(tables):
        staged_dfs += [
            run.read(staging_spec).selectExpr("project_id", literal(name), "1")
        ]
        staged_dfs += [projects_df.selectExpr("project_id", literal(name), "0")]
    staged_counts_df = (
        reduce(DataFrame.union, staged_dfs)
        .groupBy(*TABLE_KEY)
        .agg(*aliased_columns(staged_rows="sum(count)"))
    )
    return (
        stats_df.join(changes_df, TABLE_KEY, "left")
        .fillna(0)
        .join(staged_counts_df, TABLE_KEY, "left")
    )


def _get_staging_specs(
    tables: Mapping[str, ExportTable],
) -> list[tuple[str, TableSpec]]:
    return [(name, table.staging) for name, table in tables.items() if table.staging]
