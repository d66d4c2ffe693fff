"""Run context shared by all jobs: inputs, output root and run time."""

import copy
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import catalog, schemas
from leadloom.feeds import PLATFORMS, Platform
from leadloom.functions.sql import literal, is_in
from leadloom.schemas import TableSpec
from leadloom.session import apply_defaults, cached, get_shared_dir
from leadloom.settings import DEFAULT_RUN_TIME, LATE_ARRIVAL_DELAY
from leadloom.sinks import tables
from leadloom.sinks.arrivals import PageTable
from leadloom.sinks.folders import Location, OutputFolder
from leadloom.sinks.retention import VersionLeases
from leadloom.sinks.store import ProjectSet, Store
from leadloom.sinks.tables import Table
from leadloom.sources.inputs import TableInput


class Run:
    """Context for a single job run.

    ``data_dir`` holds the read-only inputs. All data is written under ``output``, or under a new folder
    in ``spark.checkpoint.dir`` if it is omitted. Jobs that share an ``output`` can read each other's
    tables, and a job restarted with the same ``output`` and ``run_time`` resumes where it stopped.
    When used as a context manager, the run completes when the block exits without an error. Only then
    are the table versions it wrote published to the catalog.

    ``source_names`` maps the case-insensitive source names used by the ad registry and archive
    folders to platforms. Inputs listed in ``without_inputs`` are treated as missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | Store | None = None,
        run_time: datetime = DEFAULT_RUN_TIME,
        source_names: Mapping[str, str] | None = None,
        without_inputs: Collection[str] = (),
    ):
        apply_defaults(spark)
        self.spark = spark
        self.data_dir = str(data_dir)
        self.time = run_time
        self.source_names = source_names or {
            platform.name: platform.name for platform in PLATFORMS
        }
        self.without_inputs = without_inputs
        self.after_catching_up: list[Callable[[], None]] = []
        self._stores = (
            [output if isinstance(output, Store) else Store(spark, output)]
            if output
            else []
        )
        self._page_tables: dict[str, PageTable] = {}
        self._opened: set[str] = set()

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            versions = {
                name: self.store.folder(name).version() for name in self._opened
            }
            input_path = Location(self.spark, self.data_dir).qualified()
            published = self.store.show(
                lambda current: current._replace(
                    versions=current.versions | versions, inputs=input_path
                )
            )
            catalog.follow(self.store, published)

    def at(self, time: datetime) -> "Run":
        """Return a copy of this run for another pass at ``time``. That pass may clean up output of earlier passes."""
        next_run = copy.copy(self)
        next_run.time, next_run._opened = time, set()
        return next_run

    @property
    def store(self) -> Store:
        if not self._stores:
            self._stores.append(
                Store(
                    self.spark, f"{get_shared_dir(self.spark)}/run-{uuid.uuid4().hex}"
                )
            )
        return self._stores[0]

    @property
    def output(self) -> str:
        return self.store.root

    @property
    def today(self) -> date:
        return self.time.date()

    @property
    def cutoff(self) -> datetime:
        """The latest CRM modification time that this run loads."""
        return self.time - LATE_ARRIVAL_DELAY

    def month_start(self, month_offset: int = 0) -> date:
        """Return the first day of the run's month, shifted by ``month_offset`` months."""
        year, month = divmod(
            self.time.year * 12 + self.time.month - 1 + month_offset, 12
        )
        return date(year, month + 1, 1)

    def label(self, step: str) -> str:
        return f"{self.time:%Y%m%dT%H%M%S}-{step}"

    def folder(self, name: str) -> OutputFolder:
        """Open an output folder for writing non-table files."""
        self._opened.add(name)
        return self.store.folder(name)

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it if it does not exist."""
        table = self.stored(spec)
        table.folder.create()
        self._opened.add(spec.name)
        return table

    def stored(self, spec: TableSpec) -> Table:
        """Open a table for reading."""
        if spec.name in schemas.PAGE_TABLE_NAMES:
            return self.pages(spec)
        return _get_table_class(spec)(
            self.store.folder(spec.name), spec, self.input(spec)
        )

    def pages(self, spec: TableSpec) -> PageTable:
        """Return a landing table of raw pages. All steps share one instance, so each delivery is registered only once."""
        return self._page_tables.setdefault(
            spec.name, PageTable(self.store.folder(spec.name), spec, self.input(spec))
        )

    def input(self, spec: TableSpec) -> TableInput:
        """Return a table's input, excluding rows of offboarded projects. Registry tables are not filtered."""
        is_registry = spec in (schemas.CRM_ACCOUNTS, schemas.AD_ACCOUNTS)
        condition = (
            self.staying(spec.columns)
            if any(self.departed) and not is_registry
            else None
        )
        return TableInput(
            self.spark,
            self.data_dir,
            spec,
            condition,
            spec.starts_from not in self.without_inputs,
        )

    @cached_property
    def departed(self) -> ProjectSet:
        return self.store.departed() if self._stores else ProjectSet()

    def staying(self, columns: Collection[str]) -> str:
        """Return a SQL predicate that excludes offboarded projects from a table with the given columns."""
        return f"NOT {self.departed.own(columns)}"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current state: its input plus any appends or overwrites by the jobs run so far."""
        return self.stored(spec).read() if self._stores else self.input(spec).read()

    def read_held(
        self, spec: TableSpec, reader: str, version: int | None = None
    ) -> DataFrame:
        """Read a table version (the current one by default), retaining it until ``reader`` releases its ``VersionLeases``."""
        folder = self.store.folder(spec.name)
        return _get_table_class(spec)(
            folder.at(VersionLeases(folder).hold(reader, version)),
            spec,
            self.input(spec),
        ).read()

    def summary(self, spec: TableSpec) -> DataFrame:
        """Return a table's row counts and min/max statistics, avoiding a scan if the last write stored them."""
        return (
            self.stored(spec).summary()
            if self._is_written(spec)
            else tables.compute_summary_stats(self.read(spec), spec)
        )

    def platform_of(self, source_name: str) -> str:
        """Return a SQL expression that maps a source name to its platform, or to null if it is unknown."""
        map_entries = (
            f"{literal(name.lower())}, {literal(platform)}"
            for name, platform in self.source_names.items()
        )
        return f"try_element_at(map({', '.join(map_entries)}), lower({source_name}))"

    def ad_accounts(self) -> DataFrame:
        """Read the ad registry with ``source_name`` normalized to the platform name."""
        return self.read(schemas.AD_ACCOUNTS).withColumn(
            "source_name", F.expr(self.platform_of("source_name"))
        )

    def read_ad_history(self, platform: Platform | None = None) -> DataFrame:
        """Read the ad history of one or all platforms. Once written, a platform's table overrides its input rows."""
        return self._of_ad_history(self.read, platform)

    def ad_history_ends(self, platform: Platform | None = None) -> DataFrame:
        """Return summary rows that include each account's maximum ``date`` and ``ingest_seq``."""
        columns = *schemas.AD_HISTORY.summary_by, *schemas.AD_HISTORY.extremes_of
        return self._of_ad_history(
            lambda spec: self.summary(spec).select(*columns), platform
        )

    def publish(
        self, spec: TableSpec, df: DataFrame, order_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored result."""
        table = self.table(spec)
        table.replace(df, self.label("publish"), order_by)
        return table.read()

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add the run time to ``df`` as the ``insert_date`` load timestamp."""
        return df.selectExpr("*", f"{literal(self.time)} AS insert_date")

    def quarantine(self, records: DataFrame, label: str) -> None:
        """Append failed pages and malformed records, with their raw text, to the quarantine table."""
        feed_column, project_column = (
            ("feed", "project_id")
            if "project_id" in records.columns
            else ("platform", "project_name")
        )
        passthrough_columns = schemas.omit(
            schemas.QUARANTINE.columns, "feed", "project", *schemas.LOAD_TIME_SCHEMA
        )
        rejected_df = records.filter("reason IS NOT NULL").selectExpr(
            *passthrough_columns,
            f"{feed_column} AS feed",
            f"{project_column} AS project",
        )
        self.table(schemas.QUARANTINE).append(self.stamped(rejected_df), label)

    @contextmanager
    def screened(self, records: DataFrame, label: str) -> Iterator[DataFrame]:
        """Quarantine invalid ``records`` and yield all of them, cached for the block so they are parsed only once."""
        with cached(records):
            self.quarantine(records, label)
            yield records

    def _is_written(self, spec: TableSpec) -> bool:
        return bool(self._stores and self.store.folder(spec.name).commits())

    def _of_ad_history(
        self, read_table: Callable[[TableSpec], DataFrame], platform: Platform | None
    ) -> DataFrame:
        refreshed_platforms = [
            p
            for p in ([platform] if platform else PLATFORMS)
            if self._is_written(p.history)
        ]
        if platform:
            history_df = read_table(
                platform.history if refreshed_platforms else schemas.AD_HISTORY
            )
            return history_df.filter(f"platform = {literal(platform.name)}")
        unrefreshed_df = read_table(schemas.AD_HISTORY).filter(
            "NOT " + is_in("platform", (p.name for p in refreshed_platforms))
        )
        return reduce(
            DataFrame.unionByName,
            (read_table(p.history) for p in refreshed_platforms),
            unrefreshed_df,
        )


def _get_table_class(spec: TableSpec) -> type[Table]:
    if spec.by_month_of:
        return tables.MonthlyTable
    if spec.bucket_by:
        return tables.BucketedTable
    return tables.ClusteredTable if schemas.FILE_COLUMN in spec.summary_by else Table
