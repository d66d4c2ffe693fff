"""Export CRM tables as semicolon-delimited CSV files, partitioned by registered project."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.plans.crm_tables import DEFAULT_VERSION_RULE, build_final_rows
from leadloom.run import Run
from leadloom.schemas import Schema
from leadloom.session import run_concurrently, is_small
from leadloom.sinks.files import read_csv, write_csv
from leadloom.sinks.folders import Location
from leadloom.sources.registry import join_registered_projects

EXPORTS_DIR = "exports"


def export_tables(
    run: Run, tables: Mapping[str, DataFrame], source_state: list | None = None
) -> str:
    """Write the tables to ``<path>/table_name=<table>/folder=<project folder>`` and return the path.

    Each export uses a new path, so it cannot contain stale files from an earlier one. A project gets no
    files for a table in which it has no rows. Large tables are not shuffled, so a project gets one file from
    each task that reads any of its rows.

    ``source_state`` is a fingerprint that changes whenever the tables may have changed. If it and the registry are
    unchanged since the last export, and that export's files are intact, the write is skipped and its path is returned.
    """
    accounts = run.read(schemas.CRM_ACCOUNTS)
    folder = run.folder(EXPORTS_DIR)
    label = run.label("export")
    commit_metadata = {
        "built_from": source_state
        and [*source_state, run.stored(schemas.CRM_ACCOUNTS).state()]
    }
    if (
        source_state
        and folder.last_facts().get("built_from") == commit_metadata["built_from"]
    ):
        last_commit = folder.commits()[-1]
        location = Location(run.spark, last_commit.path)
        if (
            last_commit.label <= label
            and location.exists()
            and location.size() == folder.facts(last_commit)["bytes"]
        ):
            return last_commit.path

    def export_table(path: str, table_name: str, df: DataFrame) -> None:
        registered_df = join_registered_projects(df, accounts, "folder").selectExpr(
            *df.columns, "folder"
        )
        write_csv(
            registered_df,
            get_table_path(path, table_name),
            ["folder"],
            separator=";",
            gathers=is_small(df),
        )

    with folder.writing(label, facts=commit_metadata) as path:
        run_concurrently(
            run.spark,
            *(
                partial(export_table, path, table_name, df)
                for table_name, df in tables.items()
            ),
        )
        commit_metadata["bytes"] = source_state and Location(run.spark, path).size()
    return path


def get_latest_export_path(run: Run) -> str:
    """Return the path of the latest export as of the run time."""
    return [
        commit.path
        for commit in run.store.folder(EXPORTS_DIR).commits()
        if commit.label <= run.label("export")
    ][-1]


def get_table_path(path: str, table_name: str) -> str:
    return f"{path}/table_name={table_name}"


def read_export(
    spark: SparkSession,
    path: str,
    table_name: str,
    columns: Schema,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read one exported table with its ``folder`` column and any ``extra_columns``, listing only that table's files."""
    df = read_csv(
        spark,
        get_table_path(path, table_name),
        columns | {"folder": schemas.TEXT},
        separator=";",
    )
    return df.selectExpr("folder", *columns, *extra_columns)


def project_csv_export(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_VERSION_RULE, **options
) -> DataFrame:
    """Export final deals, leads and stage events per project, and return the leads read back from the export."""
    with Run(spark, data_dir, **options) as run:
        tables = {
            feed.name: build_final_rows(run.read(feed.table), feed, rule).selectExpr(
                *feed.final.columns
            )
            for feed in feeds.CORE_DELTA_FEEDS
        }
        return read_export(
            spark, export_tables(run, tables), feeds.LEADS.name, schemas.LEAD_SCHEMA
        )
