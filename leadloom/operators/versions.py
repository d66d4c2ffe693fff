"""Derive current rows from an append-only log of fetched versions.

Rows are selected with aggregates rather than window functions. Partial aggregation reduces each input partition
before the shuffle, so an entity with billions of versions shuffles only one row per partition.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from leadloom.functions.sql import all_not_null, aliased_columns, struct
from leadloom.operators.joins import bloom_semi_join
from leadloom.session import is_small

ENTITY_KEY = ("project_id", "id")
LOAD_RANK = ("insert_date", "ingest_seq")
VERSION_RANK = ("date_modify", *LOAD_RANK)


def _select_row_per_key(
    agg_function: str,
    rows: DataFrame,
    keys: Sequence[str],
    rank: Sequence[str],
    columns: Iterable[str],
    aggregates: dict[str, str],
) -> DataFrame:
    value_columns = [column for column in columns if column not in keys]
    row_expr = f"{agg_function}({struct(*value_columns)}, {struct(*rank)})"
    return (
        rows.groupBy(*keys)
        .agg(*aliased_columns(_winner=row_expr, **aggregates))
        .selectExpr(*keys, "_winner.*", *aggregates)
    )


def greatest_rows(
    rows: DataFrame,
    keys: Sequence[str],
    rank: Sequence[str],
    columns: Iterable[str],
    **aggregates: str,
) -> DataFrame:
    """Return ``columns`` of the row with the maximum ``rank`` per key (nulls lowest), plus any ``aggregates``."""
    return _select_row_per_key("max_by", rows, keys, rank, columns, aggregates)


def get_min_rows_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    rank: Sequence[str],
    columns: Iterable[str],
    **aggregates: str,
) -> DataFrame:
    """Return ``columns`` of the row with the minimum ``rank`` per key (nulls lowest), plus any ``aggregates``."""
    return _select_row_per_key("min_by", rows, keys, rank, columns, aggregates)


def latest_versions(
    staging: DataFrame, columns: Iterable[str], **aggregates: str
) -> DataFrame:
    """Return exactly one row per project and id: the latest modified, with ties going to the last loaded."""
    return greatest_rows(
        staging.filter(all_not_null("id")),
        ENTITY_KEY,
        VERSION_RANK,
        columns,
        **aggregates,
    )


def first_version_expr(*columns: str) -> str:
    """Build an aggregate for ``latest_versions`` that returns a struct of the columns from the earliest version."""
    return f"min_by({struct(*columns)}, struct(date_modify IS NULL, date_modify, ingest_seq))"


def deduplicate_changes(staging: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the last loaded row per project, id and modification time."""
    valid_rows = staging.filter(all_not_null("id", "date_modify"))
    return greatest_rows(valid_rows, [*ENTITY_KEY, "date_modify"], LOAD_RANK, columns)


def get_max_timestamps(staging: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return the maximum modification time and, independently, the maximum load time per key."""
    return (
        staging.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                date_modify="max(date_modify)", insert_date="max(insert_date)"
            )
        )
    )


def holding_both_maxima(
    staging: DataFrame, columns: Iterable[str], keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the distinct rows that match both of their key's timestamps from ``get_max_timestamps``.

    A key yields no row if an older version was loaded last, and several if tied rows differ. With the
    default key, projects that share an id collide. ``latest_versions`` has none of these problems.
    For a large table, little more than the keys, the two timestamps and the tied rows is shuffled.
    """
    columns = list(columns)
    max_timestamps = get_max_timestamps(staging, keys)
    if is_small(staging) or not set(keys) <= set(columns):
        return (
            staging.join(max_timestamps, max_timestamps.columns, "left_semi")
            .selectExpr(*columns)
            .distinct()
        )
    unique_rows, possible_duplicates = bloom_semi_join(
        staging, max_timestamps, max_timestamps.columns
    )
    return unique_rows.selectExpr(*columns).union(
        possible_duplicates.selectExpr(*columns).distinct()
    )


def deduplicate_refetches(staging: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Deduplicate on ``columns``, keeping the last loaded row and the number of occurrences as ``copies``."""
    return greatest_rows(
        staging, list(columns), LOAD_RANK, LOAD_RANK, copies="count(*)"
    )


def merge_versions(
    target: DataFrame, batch: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Upsert one version per entity into a table of current rows, and record the outcome in ``action``.

    A version is ``inserted`` if its entity is new. It replaces the stored row, as ``updated``, if it
    differs from it and is not older. All other stored rows are ``kept``.
    """
    row_struct = struct(*(column for column in columns if column not in ENTITY_KEY))
    existing = target.selectExpr(*ENTITY_KEY, f"{row_struct} AS stored")
    incoming = batch.selectExpr(*ENTITY_KEY, f"{row_struct} AS fetched")
    action_expr = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN fetched IS NULL OR fetched <=> stored OR stored.date_modify > fetched.date_modify THEN 'kept'
        ELSE 'updated' END"""
    return (
        existing.join(incoming, list(ENTITY_KEY), "full")
        .selectExpr(
            *ENTITY_KEY,
            f"{action_expr} AS action",
            "IF(action = 'kept', stored, fetched) AS merged",
        )
        .selectExpr(*ENTITY_KEY, "merged.*", "action")
    )
