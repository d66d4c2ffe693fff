"""Deduplicate and filter rows by id."""

from pyspark.sql import DataFrame

from leadloom.functions.sql import aliased_columns
from leadloom.operators.joins import sifted
from leadloom.session import checkpoint_to_parquet


def deduplicate_by_id(
    df: DataFrame, id_column: str, ids_from: DataFrame | None = None
) -> DataFrame:
    """Keep one row per id, choosing the one whose JSON sorts last. Rows with a null id are all kept.

    If there are no duplicates, only the ids are shuffled. When ``df`` is expensive to compute, pass a
    materialized table with the same ids as ``ids_from``.
    """
    ids = (df if ids_from is None else ids_from).select(id_column).dropna()
    duplicate_ids = ids.groupBy(id_column).count().filter("count > 1").select(id_column)
    if not duplicate_ids.count():
        return df
    duplicate_rows = df.join(duplicate_ids, id_column, "left_semi").selectExpr(
        id_column, "struct(*) AS row"
    )
    deduplicated_rows = (
        duplicate_rows.groupBy(id_column)
        .agg(*aliased_columns(row="max_by(row, to_json(row))"))
        .select("row.*")
    )
    return exclude_ids(df, duplicate_ids, id_column).unionByName(deduplicated_rows)


def exclude_ids(df: DataFrame, excluded_df: DataFrame, id_column: str) -> DataFrame:
    """Remove rows whose id is in ``excluded_df`` using an anti join, preserving column order."""
    ids = excluded_df.selectExpr(f"{id_column} AS dropped_id")
    return df.join(ids, df[id_column] == ids["dropped_id"], "left_anti")


def exclude_few_ids(df: DataFrame, excluded_df: DataFrame, id_column: str) -> DataFrame:
    """Like ``exclude_ids``, but for wide rows when few are removed. Retained rows are scanned twice, not shuffled."""
    ids = checkpoint_to_parquet(excluded_df.select(id_column))
    candidate_df, unmatched_df = sifted(df, ids, id_column)
    return unmatched_df.union(exclude_ids(candidate_df, ids, id_column))
