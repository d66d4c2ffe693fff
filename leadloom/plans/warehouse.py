"""Store-wide jobs: a combined run for all named tables, and rebuilds with retention to bound storage size."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds
from leadloom.functions.sql import literal, aliased_columns
from leadloom.operators.ad_history import deduplicate_clustered_by_ad
from leadloom.plans.ad_history import (
    read_history_lines,
    materialize_in_file_order,
    write_history_files,
)
from leadloom.plans.ad_star import refresh_and_publish
from leadloom.plans.crm_run import CORE_TABLES, select_export_tables, load_and_export
from leadloom.plans.crm_tables import DEFAULT_VERSION_RULE, build_final_rows
from leadloom.run import Run
from leadloom.schemas import AD_DAY_SCHEMA, INT, LONG, PROJECT_SCHEMA, TEXT, TableSpec
from leadloom.session import run_concurrently, scratch_scope
from leadloom.sinks.files import read_parquet
from leadloom.sinks.folders import Commit, Location
from leadloom.sinks.retention import (
    RETENTION_LOG,
    VersionLeases,
    expire_superseded_versions,
)

_AD_HISTORY = "ad_history"
# Tables rebuilt in each round, mapped to their folder names.
_REBUILT_TABLES = {feed.name: feed.final.name for feed in feeds.CORE_DELTA_FEEDS} | {
    _AD_HISTORY: "ad_history_csv"
}

_VERSION_SCHEMA = {"table_name": TEXT, "round_no": INT, "project": TEXT}
PUBLISHED_ROWS = TableSpec("published_rows", _VERSION_SCHEMA | {"row_count": LONG})


class SnapshotReader(NamedTuple):
    """A reader that leases the table version from ``round_no``, indefinitely or until ``until_round`` begins."""

    table: str
    round_no: int
    until_round: int | None = None


DEFAULT_READERS = {
    "audit": SnapshotReader("fact_deals", 2),
    "monthly_report": SnapshotReader(_AD_HISTORY, 1, until_round=4),
}


def warehouse_run(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_VERSION_RULE, **options
) -> DataFrame:
    """Run the CRM and advertising pipelines concurrently and publish all tables atomically once both finish.

    A query that joins deals to ad spend therefore always sees a consistent snapshot. Returns the ``row_count`` and
    ``newest_change`` of each project's exported CRM tables and marketing facts.
    """
    with Run(spark, data_dir, **options) as run:
        crm_task = partial(
            load_and_export, run, select_export_tables(run, CORE_TABLES), rule
        )
        crm_summary, star_summary = run_concurrently(
            spark, crm_task, partial(refresh_and_publish, run)
        )
    fact_summary = star_summary.groupBy(
        *aliased_columns(table_name="'fact_marketing'", project="project_name")
    ).agg(
        *aliased_columns(
            row_count="sum(fact_rows)",
            newest_change="CAST(max(newest_date) AS TIMESTAMP_NTZ)",
        )
    )
    return fact_summary.union(
        crm_summary.select("table_name", "project_id", "row_count", "newest_change")
    )


def store_retention(
    spark: SparkSession,
    data_dir: str,
    rounds: int = 5,
    days_apart: int = 7,
    readers: Mapping[str, Sequence] = DEFAULT_READERS,
    rule: str = DEFAULT_VERSION_RULE,
    **options,
) -> DataFrame:
    """Rebuild the final CRM tables and the CSV ad history as of several points in time, expiring superseded versions.

    The last of the ``rounds`` is as of the run time. Each round ends by expiring every version that is neither current
    nor leased, whether by one of the ``readers`` (a mapping of name to ``SnapshotReader``) or by anyone else. Only
    files written by this job are deleted. All other expirable files are listed in the ``retention_log``, including
    after a restart.

    Returns, per table, round and project, the ``row_count`` read back at publish time, the ``rows_left`` in its files
    at the end, and the round in which it was expired (``freed_in``).
    """
    last_run = Run(spark, data_dir, **options)
    runs = {
        round_no: last_run.at(
            last_run.time - timedelta(days_apart * (rounds - round_no))
        )
        for round_no in range(1, rounds + 1)
    }

    @cache
    def get_ad_history() -> DataFrame:
        """Deduplicate the ad history once for all rounds.

        Duplicates share a date, so each round's history is a subset of the latest round's, in the same order.
        """
        latest_run = max(runs.values(), key=lambda run: run.time)
        return materialize_in_file_order(
            deduplicate_clustered_by_ad(
                latest_run.read_ad_history().filter(_as_of_date_predicate(latest_run))
            )
        )

    for round_no, run in runs.items():
        is_published = run.stored(PUBLISHED_ROWS).holds(run.label("round"))
        if not is_published or round_no == rounds:
            _publish_round(
                run,
                round_no,
                {name: SnapshotReader(*reader) for name, reader in readers.items()},
                rule,
                get_ad_history,
            )
            expire_superseded_versions(
                run.store, run.label("round"), _REBUILT_TABLES.values()
            )
    return _reconcile_row_counts(runs)


def _as_of_date_predicate(run: Run) -> str:
    return f"date IS NULL OR date <= {literal(run.today)}"


def _publish_round(
    run: Run,
    round_no: int,
    readers: Mapping[str, SnapshotReader],
    rule: str,
    get_ad_history: Callable[[], DataFrame],
) -> None:
    label = run.label("round")
    leases = {
        name: VersionLeases(run.store.folder(_REBUILT_TABLES[reader.table]))
        for name, reader in readers.items()
    }
    for name, reader in readers.items():
        if reader.until_round == round_no:
            leases[name].release(name)

    def rebuild_crm_table(feed: feeds.Feed) -> None:
        if not (table := run.table(feed.final)).holds(label):
            staged = run.read(feed.table).filter(f"insert_date <= {literal(run.time)}")
            with scratch_scope():
                table.replace(build_final_rows(staged, feed, rule), label)

    def rewrite_ad_history() -> None:
        folder = run.folder(_REBUILT_TABLES[_AD_HISTORY])
        if all(commit.label != label for commit in folder.commits()):
            write_history_files(
                folder,
                get_ad_history().filter(_as_of_date_predicate(run)),
                AD_DAY_SCHEMA,
                label,
                is_in_file_order=True,
            )

    with run:
        run_concurrently(
            run.spark,
            rewrite_ad_history,
            *(partial(rebuild_crm_table, feed) for feed in feeds.CORE_DELTA_FEEDS),
        )
        for name, reader in readers.items():
            if reader.round_no == round_no:
                leases[name].hold(name, _written(run, reader.table).number)
        published_rows = reduce(
            DataFrame.union,
            (_read_published_rows(run, round_no, table) for table in _REBUILT_TABLES),
        )
        run.table(PUBLISHED_ROWS).append(
            published_rows.groupBy(*_VERSION_SCHEMA).agg(
                *aliased_columns(row_count="count(*)")
            ),
            label,
        )


def _written(run: Run, table: str) -> Commit:
    return next(
        commit
        for commit in run.store.folder(_REBUILT_TABLES[table]).commits()
        if commit.label == run.label("round")
    )


def _read_published_rows(run: Run, round_no: int, table: str) -> DataFrame:
    path = _written(run, table).path
    df = (
        read_history_lines(run.spark, path)
        if table == _AD_HISTORY
        else read_parquet(run.spark, path, PROJECT_SCHEMA)
    )
    project_expr = (
        "coalesce(project_name, '')" if table == _AD_HISTORY else "project_id"
    )
    return df.selectExpr(
        f"{literal(table)} AS table_name",
        f"{round_no} AS round_no",
        f"{project_expr} AS project",
    )


def _reconcile_row_counts(runs: Mapping[int, Run]) -> DataFrame:
    last_run = runs[max(runs)]
    round_by_label = {run.label("round"): round_no for round_no, run in runs.items()}
    log = last_run.store.folder(RETENTION_LOG)
    expiry_round_by_path = {
        path: round_by_label.get(entry.label)
        for entry in log.commits()
        for path in log.facts(entry)["freed"]
    }
    paths = {
        (table, round_no): _written(run, table).path
        for round_no, run in runs.items()
        for table in _REBUILT_TABLES
    }
    expiry_entries = (
        f"'{table} {round_no}', int({literal(expiry_round_by_path.get(path))})"
        for (table, round_no), path in paths.items()
    )

    published_counts = (
        last_run.stored(PUBLISHED_ROWS)
        .written_by(*round_by_label)
        .selectExpr("*", "0L AS rows_left")
    )
    retained_versions = (
        version
        for version, path in paths.items()
        if Location(last_run.spark, path).exists()
    )
    retained_dfs = (
        _read_published_rows(runs[round_no], round_no, table).selectExpr(
            "*", "0L", "1L"
        )
        for table, round_no in retained_versions
    )
    return (
        reduce(DataFrame.union, retained_dfs, published_counts)
        .groupBy(*_VERSION_SCHEMA)
        .agg(*aliased_columns(row_count="sum(row_count)", rows_left="sum(rows_left)"))
        .selectExpr(
            "*",
            f"map({', '.join(expiry_entries)})[concat(table_name, ' ', round_no)] AS freed_in",
        )
    )
