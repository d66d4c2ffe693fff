"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadloom.functions.sql import all_not_null, aliased_columns
from leadloom.operators.joins import null_safe_join

_BAND_BITS = 14


def _add_cumulative_count(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``_through``, the running total of ``_count`` per key, including the current row."""
    window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return counts.selectExpr("*", f"sum(_count) OVER ({window}) AS _through")


def median_seconds(
    rows: DataFrame, keys: Sequence[str], duration_column: str = "seconds"
) -> DataFrame:
    """Compute the exact ``median_seconds`` of the non-null durations per key. Even counts average the middle two.

    Spark's ``median`` collects all of a group's values in one task. This builds a histogram with bands of about
    4.5 hours, finds the one or two bands that contain the median, and ranks individual values only there. Per group,
    a task processes at most the band counts (about 2,000 per year of duration) or the values of one band.
    """
    durations = rows.filter(all_not_null(duration_column)).selectExpr(
        *keys, duration_column, f"shiftright({duration_column}, {_BAND_BITS}) AS _band"
    )
    value_counts = durations.groupBy(*keys, "_band", duration_column).agg(
        *aliased_columns(_count="count(*)")
    )
    band_counts = value_counts.groupBy(*keys, "_band").agg(
        *aliased_columns(_count="sum(_count)")
    )
    contains_median = (
        "{through} >= (_size + 1) DIV 2 AND {through} - _count <= _size DIV 2"
    )
    median_bands = (
        _add_cumulative_count(band_counts, keys, "_band")
        .selectExpr("*", f"sum(_count) OVER (PARTITION BY {', '.join(keys)}) AS _size")
        .filter(contains_median.format(through="_through"))
        .selectExpr(*keys, "_band", "_size", "_through - _count AS _below")
    )
    return (
        _add_cumulative_count(
            null_safe_join(value_counts, median_bands, [*keys, "_band"]),
            [*keys, "_band"],
            duration_column,
        )
        .filter(contains_median.format(through="_below + _through"))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                median_seconds=f"(min({duration_column}) + max({duration_column})) / 2"
            )
        )
    )
