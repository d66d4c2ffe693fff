"""Read tables from a job's input directory."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.schemas import Schema, TableSpec, to_ddl
from leadloom.sinks.folders import FileInfo, Location, escape_glob

_REGISTRIES = (schemas.CRM_ACCOUNTS, schemas.AD_ACCOUNTS)

# The CSV dialect exported by spreadsheets and database tools.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}


def null_columns(schema: Schema) -> str:
    return ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )


def no_rows(spark: SparkSession, schema: Schema) -> DataFrame:
    return spark.sql(f"SELECT {null_columns(schema)} WHERE false")


def input_path(data_dir: str, spec: TableSpec, suffix: str = "parquet") -> str:
    return f"{data_dir}/{spec.starts_from}.{suffix}"


def find_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> Location | None:
    """Return the file or directory ``<name>.parquet``, falling back to ``<name>.csv``, or None if neither exists."""
    candidates = (
        Location(spark, input_path(data_dir, spec, suffix))
        for suffix in ("parquet", "csv")
    )
    return (
        next((location for location in candidates if location.exists()), None)
        if spec.starts_from
        else None
    )


def has_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    return find_input(spark, data_dir, spec) is not None


def read_input(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files: Sequence[FileInfo] | None = None,
) -> DataFrame:
    """Read a table's initial rows, optionally from only the given ``files``.

    Registries are required. Any other input may be missing, e.g. before the first run, and is then read
    as empty. An input that exists but is unreadable raises an error.
    """
    location = find_input(spark, data_dir, spec)
    if location is None and spec.starts_from and not Location(spark, data_dir).exists():
        raise FileNotFoundError(f"there is no input folder {data_dir}")
    if location is None and spec in _REGISTRIES:
        return read_csv(spark, input_path(data_dir, spec, "csv"), spec.columns)
    if location is None or files == []:
        return no_rows(spark, spec.columns)
    paths = [escape_glob(file.path) for file in files or [location]]
    if location.path.endswith(".csv"):
        return read_csv(spark, paths, spec.columns)
    read_options = (
        {"basePath": location.path} if files and not location.is_file() else {}
    )
    return (
        spark.read.schema(to_ddl(spec.columns)).options(**read_options).parquet(*paths)
    )


@dataclass(frozen=True)
class TableInput:
    """A table's input for one run: the rows matching ``condition``, or no rows if ``is_read`` is false."""

    spark: SparkSession
    data_dir: str
    spec: TableSpec
    condition: str | None = None
    is_read: bool = True

    def read(self, files: Sequence[FileInfo] | None = None) -> DataFrame:
        if not self.is_read:
            return no_rows(self.spark, self.spec.columns)
        df = read_input(self.spark, self.data_dir, self.spec, files)
        return df.filter(self.condition) if self.condition else df

    def files(self) -> list[FileInfo]:
        location = self.is_read and find_input(self.spark, self.data_dir, self.spec)
        return location.files() if location else []

    def version(self) -> str:
        """Return a fingerprint that changes when a file is added, modified or removed."""
        return hashlib.sha256(repr(self.files()).encode()).hexdigest()[:16]


def read_csv(
    spark: SparkSession, path: str | list[str], schema: Schema, only: str = "true"
) -> DataFrame:
    """Read the ``schema`` columns of a spreadsheet or database export by name, dropping others such as tokens.

    Values that cannot be cast become null. ``only`` is a filter on the raw string values, applied before casting.
    """
    raw_df = spark.read.options(**CSV_OPTIONS).csv(path).filter(only)
    column_exprs = {
        name: (
            "NULL"
            if name in schemas.CALL_SCHEMA and name not in raw_df.columns
            else f"`{name}`"
        )
        for name in schema
    }
    return raw_df.selectExpr(
        *(
            f"try_cast({column_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def find_unparseable_rows(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Return the rows of ``read_input`` with a non-blank CSV value that cannot be cast to its column's type."""
    if Location(spark, input_path(data_dir, spec)).exists():
        return no_rows(spark, spec.columns)
    cast_failures = (
        f"trim(`{name}`) != '' AND try_cast(`{name}` AS {data_type}) IS NULL"
        for name, data_type in spec.columns.items()
    )
    return read_csv(
        spark,
        input_path(data_dir, spec, "csv"),
        spec.columns,
        only=" OR ".join(cast_failures),
    )
