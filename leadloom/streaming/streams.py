"""Utilities for reading tables as streams and processing all available data.

Every job here can be rerun with the same ``output``. Spark's checkpoint tracks which files have
been read, and each write is labeled with its batch ID, so replaying a batch after a crash is
idempotent. No job uses an event-time watermark: rows may arrive arbitrarily late, and results
do not depend on how the input is batched or ordered.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from leadloom.functions.sql import aliased_columns, is_in
from leadloom.operators.joins import null_safe_join
from leadloom.run import Run
from leadloom.schemas import (
    FILE_COLUMN,
    INT,
    PAGE_TABLE_NAMES,
    TEXT,
    Schema,
    TableSpec,
    to_ddl,
)
from leadloom.session import cached
from leadloom.sinks.folders import APPEND, REPLACE, Location, OutputFolder, escape_glob
from leadloom.sinks.retention import VersionLeases
from leadloom.sinks.tables import Table
from leadloom.sources.inputs import input_path

# Target number of micro-batches for a table's backlog. More are used if they would exceed MAX_BYTES_PER_BATCH.
BACKLOG_BATCHES = 3
MAX_BYTES_PER_BATCH = 128 << 30

# Number of hash buckets per hour in a ``dedup_table_spec`` table.
_HASH_BUCKETS = 4096


def read_stream(run: Run, spec: TableSpec, consumer: str) -> DataFrame:
    """Read a table as a file stream: its snapshot when ``consumer`` first reads it, plus all later additions.

    New rows come from new input files and from appends committed by jobs, both of which are read in place.
    Later replace commits, such as compactions, contain no new rows and are skipped. Rows of offboarded
    projects are filtered out.
    """
    start_version, committed_stream = _written(
        run, spec, run.store.folder(spec.name), consumer
    )
    source = Location(run.spark, input_path(run.data_dir, spec))
    if (
        (start_version and spec.name not in PAGE_TABLE_NAMES)
        or spec.starts_from in run.without_inputs
        or not source.exists()
    ):
        input_stream = _stream_folders(run, spec, run.data_dir, [])
    elif source.is_file():
        _, input_stream = _written(run, spec, _split_input_file(run, spec), consumer)
    else:
        input_stream = _stream_folders(run, spec, run.data_dir, [source.path])
    if start_version and spec.name in PAGE_TABLE_NAMES:
        input_stream = run.pages(spec).not_stored_by(start_version, input_stream)
    return input_stream.union(committed_stream).filter(run.staying(spec.columns))


def _written(
    run: Run, spec: TableSpec, table: OutputFolder, consumer: str
) -> tuple[int, DataFrame]:
    """Return the consumer's starting replace commit number (or 0) and a stream of that commit and later appends.

    A lease protects these commits from retention cleanup until the consumer has processed them.
    """
    start_marker = run.store.folder(f"start_of_{consumer}_in_{table.name}")
    commits = table.commits()
    if not start_marker.commits():
        start_version = max(
            (commit.number for commit in commits if commit.mode == REPLACE), default=0
        )
        VersionLeases(table).follow(consumer, after=max(start_version - 1, 0))
        start_marker.note(str(start_version))
    start_version = int(start_marker.commits()[0].label)
    run.after_catching_up.append(
        partial(
            VersionLeases(table).follow,
            consumer,
            after=commits[-1].number if commits else 0,
        )
    )
    paths = [
        c.path
        for c in commits
        if c.number == start_version or (c.number > start_version and c.mode == APPEND)
    ]
    return start_version, _stream_folders(run, spec, table.path, paths)


def _stream_folders(
    run: Run, spec: TableSpec, parent: str, folders: Sequence[str]
) -> DataFrame:
    """Stream only the given subfolders of ``parent``, so in-progress writes to sibling folders are not read."""
    folder_names = ",".join(folder.rpartition("/")[2] for folder in folders) or "_none"
    total_bytes = sum(
        location.size()
        for folder in folders
        if (location := Location(run.spark, folder)).exists()
    )
    # Use a large maxFileAge so that files moved in with an old modification time are not ignored.
    reader = run.spark.readStream.options(
        maxBytesPerTrigger=min(total_bytes // BACKLOG_BATCHES + 1, MAX_BYTES_PER_BATCH),
        maxFileAge="36500d",
    )
    return reader.schema(to_ddl(spec.columns)).parquet(
        f"{escape_glob(parent)}/{{{folder_names}}}"
    )


def _split_input_file(run: Run, spec: TableSpec) -> OutputFolder:
    """Split a single-file input into several files without a shuffle, since Spark streams whole files.

    If the file has changed, its new rows are appended as additional splits. Raises ``ValueError`` if rows
    were removed, because a stream cannot retract them.
    """
    splits = run.table(TableSpec(f"portions_of_{spec.starts_from}", spec.columns))
    source = run.input(spec)
    if not splits.holds(version := source.version()):
        df, (file,) = source.read(), source.files()
        if splits.folder.commits():
            if not splits.read().exceptAll(df).isEmpty():
                raise ValueError(
                    f"{file.path} has lost rows that were streamed; deliver new files to a folder instead"
                )
            df = df.exceptAll(splits.read())
        with splits.writing(version, APPEND) as path:
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / BACKLOG_BATCHES)
            ).parquet(path)
    return splits.folder


def process_available_batches(
    run: Run,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch`` on each available micro-batch, with a label that is stable across replays."""
    query = (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
        .option("checkpointLocation", f"{run.output}/progress_of_{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    while run.after_catching_up:
        run.after_catching_up.pop()()


def monthly_table_spec(name: str, columns: Schema) -> TableSpec:
    """Build a table spec partitioned by ``month_key``, so that a batch reads only the months it touches."""
    return TableSpec(name, columns | {"month": TEXT}, ("month",))


def month_key(time_expr: str) -> str:
    return f"coalesce(left(string({time_expr}), 7), '')"


def month_partition_filter(df: DataFrame, month_expr: str) -> str:
    """Build a ``monthly_table_spec`` partition filter for the months in ``df``, which are few enough to collect."""
    months_df = df.selectExpr(f"{month_expr} AS month").agg(
        *aliased_columns(months="collect_set(month)")
    )
    return is_in("month", months_df.first().months)


def dedup_table_spec(name: str, columns: Schema) -> TableSpec:
    """Build a monthly table spec for ``append_new_rows``. Its summary has the hash bucket range per file and hour."""
    spec = monthly_table_spec(name, columns | {"hour": TEXT, "hash_bucket": INT})
    return replace(spec, summary_by=(FILE_COLUMN, "hour"), extremes_of=("hash_bucket",))


def find_candidate_files(dedup_table: Table, df: DataFrame) -> list[str]:
    """Return the files of ``dedup_table`` that may contain duplicates of rows in ``df``, by hour and hash bucket."""
    if not dedup_table.folder.commits():
        return []
    probes = df.selectExpr("hour", "hash_bucket AS probe").distinct()
    matches = probes.join(dedup_table.summary(), "hour").filter(
        "probe BETWEEN least_hash_bucket AND hash_bucket"
    )
    return sorted(matches.selectExpr(f"collect_set({FILE_COLUMN})").first()[0])


def append_new_rows(
    dedup_table: Table, batch_df: DataFrame, time_expr: str, label: str
) -> DataFrame:
    """Append and return the batch's distinct rows that are not yet in ``dedup_table``. A replay returns the same rows.

    Duplicates share an hour and a hash. Each write is sorted by both into files of bounded size, so a row is
    compared with about one file per earlier write containing its hour. Rows from a new hour need no file reads.
    """
    if not dedup_table.holds(label):
        bucketed_df = batch_df.distinct().selectExpr(
            "*",
            f"{month_key(time_expr)} AS month",
            f"coalesce(left(string({time_expr}), 13), '') AS hour",
            f"pmod(hash({', '.join(batch_df.columns)}), {_HASH_BUCKETS}) AS hash_bucket",
        )
        with cached(bucketed_df) as incoming_df:
            existing_df = dedup_table.read_files(
                find_candidate_files(dedup_table, incoming_df)
            )
            with cached(
                null_safe_join(incoming_df, existing_df, batch_df.columns, "left_anti")
            ) as new_df:
                dedup_table.append(new_df, label)
    return dedup_table.written_by(label)
