"""Parquet tables with exactly-once appends and atomic overwrites."""

import math
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from itertools import takewhile

from pyspark.sql import DataFrame

from leadloom.functions.sql import aliased_columns, is_in
from leadloom.schemas import FILE_COLUMN, INT, LONG, TEXT, Schema, TableSpec, pick
from leadloom.session import checkpoint, get_size_in_bytes
from leadloom.sinks.files import read_parquet, write_parquet
from leadloom.sinks.folders import (
    APPEND,
    PATCH,
    REPLACE,
    Commit,
    Location,
    OutputFolder,
    get_summary_path,
)
from leadloom.sources.inputs import TableInput, no_rows


def read_stored_spec(folder: OutputFolder) -> TableSpec | None:
    """Return the table spec stored with the latest commit, or None if the folder is not a table."""
    stored_spec = folder.last_facts().get("table", {})
    fields = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in stored_spec.items()
    }
    return TableSpec(**fields) if fields else None


def compute_summary_stats(
    df: DataFrame, spec: TableSpec, *extra_keys: str, beside: DataFrame | None = None
) -> DataFrame:
    """Compute ``row_count`` and the max and min of each ``extremes_of`` column, grouped by ``summary_by``.

    ``beside`` is an existing summary of other rows to merge into the result.
    """
    keys = [*extra_keys, *spec.summary_by]
    max_columns = spec.extremes_of
    min_columns = _min_stats_schema(spec)
    key_exprs = {
        FILE_COLUMN: f"substring_index(_metadata.file_path, '/commit=', -1) AS {FILE_COLUMN}"
    }
    row_stats_df = df.selectExpr(
        *(key_exprs.get(key, key) for key in keys), "1L", *max_columns, *max_columns
    )
    row_stats_df = row_stats_df.toDF(*keys, "row_count", *max_columns, *min_columns)
    agg_exprs = {name: f"max({name})" for name in max_columns} | {
        name: f"min({name})" for name in min_columns
    }
    combined_df = row_stats_df if beside is None else row_stats_df.unionByName(beside)
    return combined_df.groupBy(*keys).agg(
        *aliased_columns(row_count="sum(row_count)", **agg_exprs)
    )


def _min_stats_schema(spec: TableSpec) -> Schema:
    return {f"least_{name}": spec.columns[name] for name in spec.extremes_of}


class Table:
    """A stored table. Until its first overwrite, it also includes the rows of its ``initial`` input, read in place."""

    # Derived partition columns, in addition to those declared in the spec.
    _parts: tuple[str, ...] = ()

    def __init__(self, folder: OutputFolder, spec: TableSpec, initial: TableInput):
        self.spark = folder.spark
        self.spec = spec
        self.folder = folder
        self._initial = initial
        self._scanned: tuple[list, DataFrame] | None = None

    def holds(self, label: str) -> bool:
        """Return whether the table has a commit with the given label."""
        return any(commit.label == label for commit in self.folder.commits())

    def inherits(self) -> bool:
        return bool(self.spec.starts_from) and all(
            commit.mode == APPEND for commit in self.folder.commits()
        )

    def state(self) -> list:
        """Return a fingerprint that changes whenever the table's contents may have changed."""
        return [
            len(self.folder.commits()),
            self._initial.version() if self.inherits() else None,
        ]

    def read(self) -> DataFrame:
        if not self.folder.commits():
            return self._initial.read()
        df = self._read_folders(self.folder.current_paths())
        return self._initial.read().unionByName(df) if self.inherits() else df

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given data files, identified by their paths in the summary."""
        return self._read_folders(
            [f"{self.folder.path}/commit={file}" for file in files]
        )

    def written_by(self, *labels: str) -> DataFrame:
        """Return the rows written by the commits with the given labels."""
        return self._read(
            [commit for commit in self.folder.commits() if commit.label in labels]
        )

    def written_before(self, label: str) -> DataFrame:
        """Return the current rows written before the commit with the given label."""
        return self._read(
            list(takewhile(lambda commit: commit.label != label, self.folder.current()))
        )

    def summary(self) -> DataFrame:
        """Return the ``compute_summary_stats`` result stored with the latest commit.

        The table is scanned only if that summary is missing or stale: before the first write, or after the
        inherited input has changed.
        """
        state = self.state()
        if self.folder.last_facts().get("summarises") == [
            *state,
            *self.spec.extremes_of,
        ]:
            spec = self.spec
            columns = (
                spec.columns
                | dict.fromkeys(self._parts, INT)
                | {FILE_COLUMN: TEXT, "row_count": LONG}
            )
            schema = pick(
                columns, *self._parts, *spec.summary_by, "row_count", *spec.extremes_of
            ) | _min_stats_schema(spec)
            return read_parquet(
                self.spark, get_summary_path(self.folder.commits()[-1].path), schema
            )
        if not self._scanned or self._scanned[0] != state:
            df = self._with_parts(self.folder.current_paths())
            df = self._initial.read().unionByName(df) if self.inherits() else df
            self._scanned = state, checkpoint(
                compute_summary_stats(df, self.spec, *self._parts)
            )
        return self._scanned[1]

    def start(self, build_df: Callable[[], DataFrame]) -> None:
        """Initialize the table from ``build_df`` if it has no commits yet."""
        if not self.folder.commits():
            self.replace(build_df(), "start")

    def append(self, df: DataFrame, label: str, **facts: object) -> None:
        """Append rows without rewriting existing data. Does nothing if ``label`` is already committed."""
        if not self.holds(label):
            with self.writing(label, APPEND, facts) as path:
                self._write_files(df, path)

    def replace(
        self, df: DataFrame, label: str, order_by: str | None = None, **facts: object
    ) -> None:
        """Overwrite the table with ``df``. The previous version stays readable until the write completes."""
        with self.writing(label, REPLACE, facts) as path:
            self._write_files(df, path, order_by)

    def keep(self, condition: str, label: str) -> None:
        """Overwrite the table with only the rows that match ``condition``."""
        self.replace(self.read().filter(condition), label)

    def _read(self, commits: list[Commit]) -> DataFrame:
        return self._read_folders([commit.path for commit in commits])

    def _read_folders(self, paths: list[str]) -> DataFrame:
        return (
            self._with_parts(paths).drop(*self._parts)
            if self._parts
            else self._with_parts(paths)
        )

    def _with_parts(self, paths: list[str]) -> DataFrame:
        columns = self.spec.columns | dict.fromkeys(self._parts, INT)
        if not paths:
            return no_rows(self.spark, columns)
        return read_parquet(
            self.spark, self.folder.path, columns, self.spec.partition_by, paths
        )

    def _declared(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        casts = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.spec.columns.items()
        )
        return df.selectExpr(*casts, *extra_exprs)

    def _write_files(
        self, df: DataFrame, path: str, order_by: str | None = None
    ) -> None:
        write_parquet(self._declared(df), path, self.spec.partition_by, order_by)

    @contextmanager
    def writing(
        self, label: str, mode: str, facts: dict | None = None, stays: str = "true"
    ) -> Iterator[str]:
        """Open a commit that also stores the spec and a summary: new files plus prior stats matching ``stays``."""
        facts = (facts or {}) | {"table": asdict(self.spec)}
        with self.folder.writing(label, mode, facts) as path:
            commit_count, input_version = (
                self.state() if self.spec.summary_by else (0, None)
            )
            prior_summary_df = (
                self.summary().filter(stays)
                if mode != REPLACE and (commit_count or input_version)
                else None
            )
            yield path
            if self.spec.summary_by:
                summary_df = compute_summary_stats(
                    self._with_parts([path]),
                    self.spec,
                    *self._parts,
                    beside=prior_summary_df,
                )
                write_parquet(summary_df, get_summary_path(path))
                facts["summarises"] = [
                    commit_count + 1,
                    input_version if mode == APPEND else None,
                    *self.spec.extremes_of,
                ]


class PartitionedTable(Table):
    """A table with numbered partitions, each in its own folder so that it can be overwritten independently."""

    _codec = "zstd"

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the ids of the partitions that ``df`` would be written to."""
        return sorted(df.selectExpr(f"collect_set({self._part_of_row()})").first()[0])

    def read_parts(self, partition_ids: Collection[int]) -> DataFrame:
        return self._read_folders(self._folders_of(partition_ids))

    def replace_parts(
        self, df: DataFrame, partition_ids: Collection[int], label: str, **facts: object
    ) -> None:
        """Atomically overwrite the given partitions with ``df``. Any that receive no rows are emptied."""
        with self.writing(
            label, PATCH, facts, stays=f"NOT {is_in(self._parts[0], partition_ids)}"
        ) as path:
            self._write_files(df, path)
            expected = {
                f"{self._parts[0]}={partition_id}" for partition_id in partition_ids
            }
            written = {
                name for name in Location(self.spark, path).names() if "=" in name
            }
            if written - expected:
                raise ValueError(
                    f"{label} has rows outside the parts that it replaces: {sorted(written - expected)}"
                )
            for name in expected - written:
                Location(self.spark, f"{path}/{name}").make_folder()

    def _part_of_row(self) -> str:
        raise NotImplementedError

    def _folders_of(self, partition_ids: Collection[int]) -> list[str]:
        partitions = self.folder.partitions()
        return [
            path
            for partition_id in partition_ids
            for path in partitions.get(f"{self._parts[0]}={partition_id}", [])
        ]

    def _write_files(
        self, df: DataFrame, path: str, order_by: str | None = None
    ) -> None:
        output_df = self._declared(df).selectExpr(
            "*", f"{self._part_of_row()} AS {self._parts[0]}"
        )
        write_parquet(
            output_df,
            path,
            [*self._parts, *self.spec.partition_by],
            order_by,
            self._codec,
        )


class MonthlyTable(PartitionedTable):
    """A table partitioned by month (e.g. 202306). Rows with a null date go to partition 0."""

    _parts = ("month",)

    def _part_of_row(self) -> str:
        return f"coalesce(year({self.spec.by_month_of}) * 100 + month({self.spec.by_month_of}), 0)"


class BucketedTable(PartitionedTable):
    """A table hash-bucketed by a key. Each full overwrite picks a bucket count targeting ``BUCKET_BYTES`` per bucket."""

    MIN_BUCKETS = 16
    BUCKET_BYTES = 64 << 20

    # BUCKET_BYTES is the size on disk, so a higher compression ratio would make each upsert rewrite more rows.
    _codec = "snappy"
    _parts = ("bucket",)
    _chosen: int | None = None

    def buckets(self) -> int:
        return self._chosen or self.folder.last_facts().get("buckets", self.MIN_BUCKETS)

    def replace(
        self, df: DataFrame, label: str, order_by: str | None = None, **facts: object
    ) -> None:
        self._chosen = max(
            self.MIN_BUCKETS, math.ceil(get_size_in_bytes(df) / self.BUCKET_BYTES)
        )
        try:
            super().replace(df, label, order_by, buckets=self._chosen, **facts)
        finally:
            self._chosen = None

    def replace_parts(
        self, df: DataFrame, partition_ids: Collection[int], label: str, **facts: object
    ) -> None:
        """Overwrite the given buckets, then rebucket the table if buckets average over four times the target size."""
        super().replace_parts(df, partition_ids, label, buckets=self.buckets(), **facts)
        max_bucket_bytes = 4 * self.BUCKET_BYTES
        if (
            get_size_in_bytes(self.read_parts(partition_ids))
            > max_bucket_bytes * len(partition_ids)
            > 0
        ):
            if get_size_in_bytes(self.read()) > max_bucket_bytes * self.buckets():
                self.replace(self.read(), f"{label}-dealt-anew")

    def _part_of_row(self) -> str:
        return f"pmod(xxhash64({self.spec.bucket_by}), {self.buckets()})"


class ClusteredTable(Table):
    """A range-clustered table. Each file covers a narrow range of the sort key, which the summary records.

    The summary is grouped by ``FILE_COLUMN`` and other columns. Rows are sorted by those columns, then ``extremes_of``.
    """

    FILE_ROWS = 250_000

    def _write_files(
        self, df: DataFrame, path: str, order_by: str | None = None
    ) -> None:
        spec = self.spec
        sort_columns = [
            *spec.partition_by,
            *(name for name in spec.summary_by if name != FILE_COLUMN),
            *spec.extremes_of,
        ]
        clustered_df = (
            self._declared(df)
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        clustered_df.write.option("maxRecordsPerFile", self.FILE_ROWS).partitionBy(
            *spec.partition_by
        ).parquet(path)


class KeyedTable:
    """A merge-on-read table with one row per key, for frequent small upserts.

    ``merge_fn`` reduces rows to one per key, and must give the same result regardless of row order or
    batching. An upsert appends only its own merged rows and readers merge across commits, so upsert cost
    scales with the batch size. Every ``check_every`` upserts, the commits are compacted if the later ones
    together are at least as large as the first. This bounds write amplification by a constant factor.
    """

    def __init__(
        self,
        table: Table,
        merge_fn: Callable[[DataFrame], DataFrame],
        check_every: int = 16,
    ):
        self.table = table
        self._fold = merge_fn
        self._check_every = check_every

    def upsert(self, df: DataFrame, label: str) -> None:
        self.table.append(self._fold(df), label)
        commits = self.table.folder.current()
        if len(commits) % self._check_every == 0:
            base_size, *delta_sizes = (
                Location(self.table.spark, commit.path).size() for commit in commits
            )
            if sum(delta_sizes) >= base_size:
                self.table.replace(self.read(), f"{label}-folded")

    def read(self) -> DataFrame:
        return self._fold(self.table.read()).selectExpr(*self.table.spec.columns)
