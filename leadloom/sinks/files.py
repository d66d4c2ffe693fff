"""Read and write Parquet and CSV files partitioned by project."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from leadloom.schemas import Schema, to_ddl

# Spreadsheet-compatible CSV: a header row, quotes escaped by doubling, and no whitespace trimming.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def parse_partition_value(dir_name: str) -> str:
    """Decode the partition value from a directory name such as ``project=A%2FB``."""
    value = dir_name.partition("=")[2]
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)


def _repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], order_by: str | None
) -> DataFrame:
    """Colocate the rows of each output partition, splitting large partitions across several tasks and files.

    Range partitions are numbered in order, so file names within a directory sort in ``order_by`` order.
    """
    if order_by:
        sort_columns = [*partition_by, order_by]
        return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    order_by: str | None = None,
    codec: str = "zstd",
) -> None:
    """Write ``df`` as Parquet. Tables are long-lived, so the default codec is Zstandard unless the session sets one."""
    codec = (
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None) or codec
    )
    _repartition_for_write(df, partition_by, order_by).write.partitionBy(
        *partition_by
    ).parquet(path, compression=codec)


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    separator: str = ",",
    order_by: str | None = None,
    gathers: bool = True,
) -> None:
    """Append CSV files under ``path``. The partition columns and ``order_by`` are omitted from the file contents.

    If ``gathers`` is false and there is no ``order_by``, the shuffle is skipped and each task writes its own file
    to every partition directory it has rows for.
    """
    output_df = (
        _repartition_for_write(df, partition_by, order_by)
        if gathers or order_by
        else df
    )
    if order_by:
        output_df = output_df.drop(order_by)
    writer = output_df.write.options(
        **CSV_DIALECT, sep=separator, emptyValue=""
    ).partitionBy(*partition_by)
    writer.mode("append").csv(path)


def read_parquet(
    spark: SparkSession,
    base_path: str,
    schema: Schema,
    partition_by: Sequence[str] = (),
    folders: Sequence[str] = (),
) -> DataFrame:
    """Read ``write_parquet`` output from ``base_path``, or only from the given ``folders`` under it.

    Partition directory names cannot distinguish an empty string from null, so null partition values are read as empty.
    """
    df = (
        spark.read.schema(to_ddl(schema))
        .option("basePath", base_path)
        .parquet(*(folders or [base_path]))
    )
    return df.selectExpr(
        *(
            f"coalesce({name}, '') AS {name}" if name in partition_by else name
            for name in schema
        )
    )


def read_csv(
    spark: SparkSession, path: str, schema: Schema, separator: str = ","
) -> DataFrame:
    """Read the CSV files under ``path`` in the format written by ``write_csv``. Empty fields are read as null.

    A header or value that does not match the schema fails the read instead of producing nulls.
    """
    reader = spark.read.schema(to_ddl(schema)).options(**CSV_DIALECT, sep=separator)
    return reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST").csv(
        path
    )
