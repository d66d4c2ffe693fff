"""Jobs that maintain the daily ad histories: refresh, rewrite and import.

Each completed export adds one JSON file to the folder ``<output>/ad_history_manifest``. Downstream tools can find the
latest ``files`` of each project in the entry with the highest ``export_no`` for its ``platform``.
"""

from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import feeds, schemas
from leadloom.feeds import Platform
from leadloom.functions.sql import literal, aliased_columns
from leadloom.operators import ad_history, landings
from leadloom.operators.groups import RegularGroups, running_sum
from leadloom.operators.incremental import (
    LoadOrder,
    compute_ad_watermarks,
    assign_ingest_seq,
)
from leadloom.operators.joins import broadcast_if_small, null_safe_join
from leadloom.operators.star import SCOPE_KEY
from leadloom.run import Run
from leadloom.schemas import AD_DAY_SCHEMA, INT, LOAD_TIME_SCHEMA, TEXT, TableSpec
from leadloom.session import cached, checkpoint, run_concurrently
from leadloom.sinks.files import parse_partition_value, read_csv, write_csv
from leadloom.sinks.folders import Location, OutputFolder
from leadloom.sources.ad_records import parse_ad_records
from leadloom.sources.csv_archive import (
    FILE_COLUMNS,
    parse_archive_lines,
    split_file_contents,
    read_archive_lines,
)
from leadloom.sources.registry import (
    broadcast_if_small_registry,
    registered_ad_accounts,
    filter_registered_ad_pages,
)

MANIFEST_NAME = "ad_history_manifest"

UNSETTLED_DAYS = TableSpec(
    "unsettled_ad_days",
    schemas.pick(AD_DAY_SCHEMA, *ad_history.ACCOUNT_DAY_KEY) | LOAD_TIME_SCHEMA,
)
_FILE_SCHEMA = schemas.pick(schemas.AD_HISTORY_FILES.columns, *FILE_COLUMNS)
IMPORTED_HISTORY = TableSpec(
    "imported_ad_history", _FILE_SCHEMA | {"line_no": INT} | AD_DAY_SCHEMA, SCOPE_KEY
)
REJECTED_LINES = TableSpec(
    "rejected_lines", _FILE_SCHEMA | {"line_no": INT, "reason": TEXT, "raw": TEXT}
)


def _nullify_unreported_measures(rows: DataFrame, platform: Platform) -> DataFrame:
    """Set the measure that a platform does not report to null, so that spurious values cannot break deduplication."""
    return rows.withColumn(platform.lacks, F.expr("bigint(NULL)"))


def refresh_history(
    run: Run,
    platform: Platform,
    keep_stray_measures: bool = False,
    day_by_day: bool = False,
) -> DataFrame:
    """Replace each registered account's last stored day with its refetch, append later days and deduplicate.

    Returns the stored history. All unprocessed landings are applied, using ``landings.build_regular_change`` or, with
    ``day_by_day``, ``landings.build_settled_change``. The step is idempotent per run time. The first refresh writes
    the full history; later ones rewrite only the months with a changed day, and nothing if there is no new landing.
    """
    table = run.table(platform.history)
    label = run.label(f"refresh-{platform.name}")
    if table.holds(label):
        return table.read()
    accounts = run.ad_accounts()
    has_commits = bool(table.folder.commits())
    pending = run.pages(schemas.AD_PAGES).waiting_for(table)
    if has_commits and not pending.arrivals:
        return table.read()
    # Keep all pages in day-by-day mode: a request's completion may be recorded on a page that names its account differently.
    pages = (
        pending.numbered_pages()
        if day_by_day
        else filter_registered_ad_pages(pending.numbered_pages(), accounts)
    )

    def load_watermarks() -> tuple[DataFrame, DataFrame]:
        history_ends = checkpoint(run.ad_history_ends(platform))
        return history_ends, broadcast_if_small_registry(
            checkpoint(
                compute_ad_watermarks(registered_ad_accounts(accounts), history_ends)
            ),
            accounts,
        )

    with cached(
        parse_ad_records(pages, platform, context=landings.CONTEXT_COLUMNS)
    ) as records:
        quarantine_invalid = partial(
            run.quarantine,
            filter_registered_ad_pages(records, accounts) if day_by_day else records,
            label,
        )
        (history_ends, watermarks), load_order, _ = run_concurrently(
            run.spark, load_watermarks, partial(LoadOrder, records), quarantine_invalid
        )
        if day_by_day:
            change, unsettled_days = landings.build_settled_change(
                records, watermarks, run.today
            )
            run.table(UNSETTLED_DAYS).append(run.stamped(unsettled_days), label)
        elif len(pending.arrivals) > 1 or not all(
            arrival.delivery for arrival in pending.arrivals
        ):
            change = landings.build_regular_change(records, watermarks, run.today)
        else:
            change = landings.build_basic_change(records, watermarks, run.today)
        change = ad_history.HistoryChange(
            broadcast_if_small_registry(change.given_up, accounts),
            load_order.after(history_ends, change.added),
        )

        def apply_change(existing: DataFrame) -> DataFrame:
            normalized = (
                existing
                if keep_stray_measures
                else _nullify_unreported_measures(existing, platform)
            )
            return ad_history.apply_history_change(
                normalized, change, watermarks, has_commits
            )

        if has_commits:
            changed_months = table.parts_of(
                change.given_up.select("date").union(change.added.select("date"))
            )
            table.replace_parts(
                apply_change(table.read_parts(changed_months)),
                changed_months,
                label,
                **pending.facts,
            )
        else:
            table.replace(
                apply_change(run.read_ad_history(platform)), label, **pending.facts
            )
    return table.read()


def materialize_in_file_order(history: DataFrame) -> DataFrame:
    """Range-partition, sort and checkpoint a history in export order. Any subset also satisfies ``is_in_file_order``."""
    sort_columns = [*SCOPE_KEY, "ingest_seq"]
    return checkpoint(
        history.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    )


def write_history_files(
    folder: OutputFolder,
    history: DataFrame,
    columns: schemas.Schema,
    label: str,
    is_in_file_order: bool = False,
    **metadata: object,
) -> str:
    """Write CSV files partitioned by project and platform, with file names and lines in ingest order."""
    lines = history.selectExpr(
        "project_name AS project",
        "platform",
        "ingest_seq",
        *schemas.omit(columns, "platform"),
    )
    partition_columns = ["project", "platform"]
    with folder.writing(label, facts=metadata) as path:
        if is_in_file_order:
            # Without an explicit sort, the writer would sort each task's rows by the partition columns only.
            sorted_lines = lines.sortWithinPartitions(
                *partition_columns, "ingest_seq"
            ).drop("ingest_seq")
            write_csv(sorted_lines, path, partition_columns, gathers=False)
        else:
            write_csv(lines, path, partition_columns, order_by="ingest_seq")
    return path


def read_history_lines(
    spark: SparkSession, path: str, columns: schemas.Schema = AD_DAY_SCHEMA
) -> DataFrame:
    """Read the rows written by ``write_history_files``, including the ``project`` partition column."""
    return read_csv(
        spark,
        path,
        schemas.omit(columns, "platform") | {"project": TEXT, "platform": TEXT},
    )


def read_history_files(
    spark: SparkSession, path: str, columns: schemas.Schema = AD_DAY_SCHEMA
) -> DataFrame:
    """Read the output of ``write_history_files``, adding each line's 1-based position in its history as ``row_no``.

    Each file is read sequentially by a single task, so its lines get consecutive ids. The ids depend
    on the cluster size at read time, so they are checkpointed. Only the per-file counts are then sorted
    and accumulated; the lines are not shuffled.
    """
    rows = read_history_lines(spark, path, columns)
    file_key = ["project", "platform", "file_no"]
    file_no_expr = "int(split_part(_metadata.file_name, '-', 2))"
    lines = checkpoint(
        rows.selectExpr(
            "*",
            f"{file_no_expr} AS file_no",
            "monotonically_increasing_id() AS line_id",
        )
    )
    file_stats = lines.groupBy(*file_key).agg(
        *aliased_columns(size="count(*)", last_id="max(line_id)")
    )
    file_offsets = checkpoint(
        RegularGroups(["project", "platform"]).scan(
            file_stats, ["file_no"], last_row=running_sum("size")
        )
    )
    return null_safe_join(lines, broadcast_if_small(file_offsets), file_key).selectExpr(
        *SCOPE_KEY,
        "last_row - (last_id - line_id) AS row_no",
        *schemas.omit(columns, *SCOPE_KEY),
    )


def export_history(run: Run, platform: Platform) -> None:
    """Export a platform's stored history as CSV, unless already up to date, and list the files in the manifest."""
    folder = run.folder(f"ad_history_{platform.name}_csv")
    table = run.stored(platform.history)
    if folder.last_facts().get("built_from") != table.state():
        write_history_files(
            folder,
            table.read(),
            platform.columns,
            run.label("export"),
            built_from=table.state(),
        )
    latest_commit = folder.commits()[-1]
    manifest_entry = Location(
        run.spark,
        f"{run.output}/{MANIFEST_NAME}/{platform.name}-{latest_commit.number:08d}.json",
    )
    if not manifest_entry.exists():
        paths = (file.path for file in Location(run.spark, latest_commit.path).files())
        by_project = groupby(
            paths, lambda path: parse_partition_value(path.split("/")[-3])
        )
        projects = [
            {"project_name": name, "files": list(files)} for name, files in by_project
        ]
        manifest_entry.write_json(
            {
                "platform": platform.name,
                "export_no": latest_commit.number,
                "projects": projects,
            }
        )


def _refresh_and_export(run: Run, platform: Platform) -> DataFrame:
    history = refresh_history(run, platform)
    export_history(run, platform)
    return history.select(*platform.columns)


def refresh_platforms(run: Run, day_by_day: bool = False) -> DataFrame:
    """Refresh and export both histories concurrently and return their union, preserving stored unreported measures."""

    def refresh(platform: Platform) -> DataFrame:
        history = refresh_history(
            run, platform, keep_stray_measures=True, day_by_day=day_by_day
        )
        export_history(run, platform)
        return history.select(*AD_DAY_SCHEMA)

    social, search = run_concurrently(
        run.spark, *(partial(refresh, platform) for platform in feeds.PLATFORMS)
    )
    return social.union(search)


def ads_catch_up_run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Update the ad histories from all pending fetches, taking each day from a single fetch.

    A restated day is therefore counted once, and a failed fetch never overrides a successful one. Requested days
    that no landing covers completely are appended to the table ``unsettled_ad_days``. Returns both histories.
    """
    with Run(spark, data_dir, **options) as run:
        return refresh_platforms(run, day_by_day=True)


def social_history_refresh(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Bring the social ad history up to date, write it as CSV per project, and return it."""
    with Run(spark, data_dir, **options) as run:
        return _refresh_and_export(run, feeds.SOCIAL)


def search_history_refresh(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Bring the search ad history up to date, write it as CSV per project, and return it."""
    with Run(spark, data_dir, **options) as run:
        return _refresh_and_export(run, feeds.SEARCH)


def ad_history_rewrite(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Deduplicate every history, write it as ordered CSV, and return the written rows with their ``row_no``."""
    run = Run(spark, data_dir, **options)
    deduplicated = ad_history.deduplicate_clustered_by_ad(run.read_ad_history())
    path = write_history_files(
        run.folder("ad_history_csv"), deduplicated, AD_DAY_SCHEMA, run.label("rewrite")
    )
    return read_history_files(spark, path)


def import_archive(
    run: Run, archive: str | None = None, extra_reject_reason: str = "NULL"
) -> DataFrame:
    """Store the valid lines of archived files as a typed history, and the rest as rejected lines.

    Files are read from the project folders under ``archive`` if given, otherwise from ``ad_history_files``.
    ``extra_reject_reason`` is a SQL expression that gives a reason to reject an otherwise valid line, or null.
    """
    raw_lines = (
        read_archive_lines(run.spark, archive)
        if archive
        else split_file_contents(run.read(schemas.AD_HISTORY_FILES))
    )
    with cached(parse_archive_lines(raw_lines, extra_reject_reason)) as lines:
        run.publish(REJECTED_LINES, lines.filter("reason IS NOT NULL"))
        return run.publish(IMPORTED_HISTORY, lines.filter("reason IS NULL"))


def ad_csv_import(
    spark: SparkSession, data_dir: str, archive: str | None = None, **options
) -> DataFrame:
    """Import archived history files with differing headers, and return their valid lines."""
    return import_archive(Run(spark, data_dir, **options), archive).drop("line_no")


def ad_history_backfill(
    spark: SparkSession, data_dir: str, archive: str | None = None, **options
) -> DataFrame:
    """Import archived files, merge them into the histories maintained by the refresh, and return those histories.

    Only days for which an account has no stored rows are added, so the archive never overrides a later
    restatement. They are appended after the stored rows in file and line order, so surrogate keys stay stable.
    Lines without an account, or in the folder of an unknown platform, are written to the rejected lines.
    """
    run = Run(spark, data_dir, **options)
    platform_expr = run.platform_of("platform")
    reject_reason = f"CASE WHEN {platform_expr} IS NULL THEN 'unknown_platform' WHEN account_id IS NULL THEN 'no_account' END"
    lines = import_archive(run, archive, reject_reason).withColumn(
        "platform", F.expr(platform_expr)
    )
    account_day_key = ad_history.ACCOUNT_DAY_KEY

    def backfill(platform: Platform) -> DataFrame:
        history = run.read_ad_history(platform)
        platform_lines = assign_ingest_seq(
            lines.filter(f"platform = {literal(platform.name)}"),
            history,
            "file_id",
            "line_no",
        )
        new_rows = null_safe_join(
            platform_lines,
            history.select(*account_day_key).distinct(),
            account_day_key,
            "left_anti",
        )
        return run.publish(
            platform.history,
            ad_history.append_to_history(
                _nullify_unreported_measures(history, platform),
                _nullify_unreported_measures(new_rows, platform),
            ),
        )

    with run:
        social, search = run_concurrently(
            spark, partial(backfill, feeds.SOCIAL), partial(backfill, feeds.SEARCH)
        )
    return social.union(search).drop("ingest_seq")
