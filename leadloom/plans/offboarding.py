"""Offboard projects by exporting their data to handover tables and deleting it from the shared tables."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.functions.sql import all_not_null, literal, aliased_columns, is_in
from leadloom.run import Run
from leadloom.schemas import LONG, TEXT, TableSpec
from leadloom.session import run_concurrently
from leadloom.sinks.files import parse_partition_value
from leadloom.sinks.folders import Commit, Location, OutputFolder
from leadloom.sinks.retention import expire_superseded_versions
from leadloom.sinks.store import ProjectSet
from leadloom.sinks.tables import Table, read_stored_spec
from leadloom.sources.registry import get_registered_projects

# The tables that all others are derived from.
SOURCE_TABLES = (
    schemas.CRM_PAGES,
    schemas.DICTIONARY_PAGES,
    schemas.DEALS_STAGING,
    schemas.LEADS_STAGING,
    schemas.DEAL_EVENTS_STAGING,
    schemas.TASKS_STAGING,
    schemas.TASK_HISTORY,
    schemas.AD_PAGES,
    schemas.AD_HISTORY,
    schemas.AD_HISTORY_FILES,
)

_PROJECT_COLUMNS = ("project_id", "project_name", "project")


class IncompleteOffboardingError(RuntimeError):
    """Raised when offboarding leaves residual ``folders`` from earlier jobs, which it is not allowed to delete."""

    def __init__(self, folders: list[str]):
        folder_list = "".join(f"\n  {folder}" for folder in folders)
        super().__init__(
            f"no table shows the departed projects any more, but clear these folders too:{folder_list}"
        )
        self.folders = folders


def project_offboarding(
    spark: SparkSession,
    data_dir: str,
    project_ids: Sequence[str] = ("7", "41"),
    **options,
) -> DataFrame:
    """Move the given projects' rows from every stored table to handover tables and exclude them from future loads.

    Ad tables identify projects by name. A name is offboarded only if the registry maps it exclusively to offboarded
    ids. The handover has one folder per table and project under ``handover_<key>``. Rows are deleted from a table only
    after its handover is fully written, and reruns and resumed runs are idempotent. The offboarding is recorded in the
    store, so later runs neither fetch nor ingest pages for these projects; other projects are unaffected. Returns
    ``rows_before`` per project for the page, staging and ad history tables, along with ``rows_handed_over`` and
    ``rows_left`` as read back after the move.

    Inputs are never modified, and files written by other jobs are never deleted. If such files may contain offboarded
    rows (e.g. superseded versions or the projects' own export folders), the job raises ``IncompleteOffboardingError``
    listing them. A rerun succeeds once they have been deleted.
    """
    if isinstance(project_ids, str):
        raise TypeError("project_ids is a list of ids")
    ids = sorted(set(map(str, project_ids)))
    key = hashlib.sha256(repr(ids).encode()).hexdigest()[:12]
    with Run(spark, data_dir, **options) as run:
        leaving = ProjectSet(ids, _get_project_names(run, ids))
        row_counts = _offboard_source_tables(run, leaving, key)
        run_concurrently(
            spark,
            *(
                partial(_offboard_derived_table, run, spec, leaving, key)
                for spec in _find_derived_tables(run)
            ),
        )
    offboarding_record = _record_offboarding(run, leaving, key)
    expire_superseded_versions(run.store, run.label(f"offboard-{key}"))
    if residual_paths := [
        path
        for folder in run.store.folders()
        for path in _find_residual_folders(folder, offboarding_record)
    ]:
        raise IncompleteOffboardingError(residual_paths)
    return row_counts


def _get_project_names(run: Run, ids: Sequence[str]) -> list[str]:
    return _get_exclusive_values(
        run.read(schemas.CRM_ACCOUNTS).filter(all_not_null("project_id")),
        "project_name",
        ids,
    )


def _get_exclusive_values(
    registry: DataFrame, column: str, ids: Sequence[str]
) -> list[str]:
    """Return the values of a registry column that are used only by the given project ids."""
    flagged_values = registry.groupBy(column).agg(
        *aliased_columns(departs=f"bool_and({is_in('project_id', ids)})")
    )
    return sorted(
        flagged_values.filter("departs").selectExpr(f"collect_set({column})").first()[0]
    )


def _offboard_source_tables(run: Run, leaving: ProjectSet, key: str) -> DataFrame:
    def offboard_table(
        name: str, spec: TableSpec, predicate: str = "true"
    ) -> DataFrame:
        table = run.table(spec)
        handover = _get_handover_table(run, spec, key)
        counts_table = run.table(
            TableSpec(
                f"offboarding_{key}/{spec.name}",
                {"owner": TEXT, "count": LONG},
                is_named=False,
            )
        )
        _move_to_handover(
            table, handover, leaving, f"offboard-{key}", counts_table, predicate
        )
        counts = [
            counts_table.read().selectExpr(
                "owner AS project",
                "count AS before",
                "0 AS handed_over",
                "0 AS remaining",
            ),
            handover.read().selectExpr("owner", "0", "1", "0"),
            table.read().selectExpr(_owner_expr(spec), "0", "0", "1"),
        ]
        return reduce(DataFrame.union, counts).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )

    # Once a platform has been refreshed, its history is stored in a separate table.
    history = schemas.AD_HISTORY
    refreshed_platforms = [
        platform
        for platform in feeds.PLATFORMS
        if run.stored(platform.history).folder.commits()
    ]
    tasks = [
        partial(offboard_table, spec.starts_from, spec)
        for spec in SOURCE_TABLES
        if spec != history
    ]
    tasks += [
        partial(
            offboard_table,
            history.name,
            history,
            "NOT "
            + is_in("platform", (platform.name for platform in refreshed_platforms)),
        )
    ]
    tasks += [
        partial(offboard_table, history.name, platform.history)
        for platform in refreshed_platforms
    ]
    grouped_counts = reduce(
        DataFrame.union, run_concurrently(run.spark, *tasks)
    ).groupBy("table_name", "project")
    return grouped_counts.agg(
        *aliased_columns(
            rows_before="sum(before)",
            rows_handed_over="sum(handed_over)",
            rows_left="sum(remaining)",
        )
    )


def _find_derived_tables(run: Run) -> list[TableSpec]:
    """Return all stored non-source tables with a project column, regardless of which job or spec created them."""
    source_names = {spec.name for spec in SOURCE_TABLES} | {
        platform.history.name for platform in feeds.PLATFORMS
    }
    specs = (
        read_stored_spec(folder)
        for folder in run.store.folders()
        if folder.name not in source_names
    )
    return [spec for spec in specs if spec and _owner_expr(spec)]


def _offboard_derived_table(
    run: Run, spec: TableSpec, leaving: ProjectSet, key: str
) -> None:
    table = (
        run.table(spec) if spec.name in run.store.shown().versions else run.stored(spec)
    )
    if not table.read().filter(leaving.own(spec.columns)).isEmpty():
        _move_to_handover(
            table, _get_handover_table(run, spec, key), leaving, f"offboard-{key}"
        )


def _owner_expr(spec: TableSpec) -> str | None:
    """Return a SQL expression for a row's project, or None if the table has no project column."""
    columns = [name for name in _PROJECT_COLUMNS if name in spec.columns]
    return f"coalesce({', '.join(columns)})" if columns else None


def _get_handover_table(run: Run, spec: TableSpec, key: str) -> Table:
    name = f"handover_{key}/{spec.starts_from or spec.name}"
    return run.table(
        TableSpec(name, spec.columns | {"owner": TEXT}, ("owner",), is_named=False)
    )


def _move_to_handover(
    table: Table,
    handover: Table,
    leaving: ProjectSet,
    label_prefix: str,
    counts_table: Table | None = None,
    predicate: str = "true",
) -> None:
    """Write offboarded rows to the handover, then delete them from the table, unless its latest commit already did so.

    Both writes share a commit label. A handover whose label is missing from the table comes from an interrupted run
    and is rewritten.
    """
    labels = [commit.label for commit in table.folder.commits()]
    if labels and labels[-1].startswith(label_prefix):
        return
    completed_labels = [label for label in labels if label.startswith(label_prefix)]
    label = f"{label_prefix}-{len(handover.folder.commits())}"
    df = table.read().filter(predicate)
    is_offboarded = leaving.own(table.spec.columns)
    df = df.selectExpr("*", f"{_owner_expr(table.spec)} AS owner")
    previous_handover = handover.written_by(*completed_labels[-1:])
    if counts_table:
        stored_counts = (
            _read_with_row_counts(table)
            .filter(predicate)
            .selectExpr(f"{_owner_expr(table.spec)} AS owner", "row_count")
        )
        by_owner = stored_counts.union(
            previous_handover.selectExpr("owner", "1L")
        ).groupBy("owner")
        counts_table.replace(
            by_owner.agg(*aliased_columns(count="sum(row_count)")), label
        )
    if not completed_labels or not df.filter(is_offboarded).isEmpty():
        handover.replace(previous_handover.unionByName(df.filter(is_offboarded)), label)
        table.keep(f"({predicate}) AND NOT {is_offboarded}", label)


def _read_with_row_counts(table: Table) -> DataFrame:
    """Return the table's precomputed summary if it has one, otherwise its rows with a ``row_count`` of 1."""
    if table.spec.summary_by and table.folder.commits():
        return table.summary()
    return table.read().selectExpr("*", "1L AS row_count")


def _record_offboarding(run: Run, leaving: ProjectSet, key: str) -> dict:
    """Log the offboarding once, with the projects' export folders and current folder versions, and return the record."""
    log = run.store.departures()
    if all(entry.label != key for entry in log.commits()):
        folders = _get_exclusive_values(
            get_registered_projects(run.read(schemas.CRM_ACCOUNTS)),
            "folder",
            leaving.ids,
        )
        versions = {folder.name: folder.version() for folder in run.store.folders()}
        log.note(key, **leaving._asdict(), folders=folders, versions=versions)
    return next(log.facts(entry) for entry in log.commits() if entry.label == key)


def _find_residual_folders(
    folder: OutputFolder, offboarding_record: dict
) -> Iterator[str]:
    """Yield the folders of a table or export that predate the offboarding and may contain offboarded rows."""
    spec = read_stored_spec(folder)
    version = offboarding_record["versions"].get(folder.name)
    if version is None or (spec and not _owner_expr(spec)):
        return
    snapshot = folder.at(version)
    yield from (
        path
        for path in folder.superseded()
        if path.startswith(tuple(_find_superseded_writes(snapshot, spec)))
    )
    yield from (
        commit.path for commit in folder.unfinished() if commit.number <= version + 1
    )
    if not spec:
        for commit in set(folder.current()) & set(snapshot.commits()):
            yield from _find_offboarded_folders(folder, commit, offboarding_record)


def _find_superseded_writes(folder: OutputFolder, spec: TableSpec | None) -> list[str]:
    """Return commit paths as of the offboarding: all of them for an export, only non-current ones for a table."""
    return [
        commit.path
        for commit in folder.commits()
        if not (spec and commit.path in folder.current_paths())
    ]


def _find_offboarded_folders(
    folder: OutputFolder, commit: Commit, offboarding_record: dict
) -> list[str]:
    """Return the offboarded projects' partition folders, or the whole commit path if it holds unpartitioned Parquet."""
    partition_values = {
        "folder": offboarding_record["folders"],
        "project": offboarding_record["names"],
        "project_name": offboarding_record["names"],
    }
    paths = set()
    for file in Location(folder.spark, commit.path).files():
        segments = file.path.partition(f"/commit={commit.name}/")[2].split("/")[:-1]
        depth = next(
            (
                index
                for index, segment in enumerate(segments)
                if segment.partition("=")[0] in partition_values
            ),
            None,
        )
        if depth is None:
            paths.update(
                [commit.path] if not segments and file.path.endswith(".parquet") else []
            )
        elif (
            parse_partition_value(segments[depth])
            in partition_values[segments[depth].partition("=")[0]]
        ):
            paths.add("/".join([commit.path, *segments[: depth + 1]]))
    return sorted(paths)
