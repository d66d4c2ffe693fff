"""Interval overlap filtering without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadloom.operators.groups import RegularGroups, apply_by_group, running_max
from leadloom.operators.joins import null_safe_join
from leadloom.session import checkpoint_to_parquet


def filter_overlapping(
    rows: DataFrame, ranges: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Keep the ``rows`` whose interval from ``start`` to ``end`` overlaps any of the ``ranges`` with the same keys.

    A range spans ``slice_start`` to ``slice_end``. All bounds are inclusive, and null or reversed bounds match
    nothing. A row overlaps a range if and only if, among the ranges that start by the row's end, the maximum end is at
    or after the row's start. This takes one running maximum over a sorted timeline, however many ranges overlap.
    """
    intervals = rows.selectExpr("*", f"{start} AS _from", f"{end} AS _to").filter(
        "_from <= _to"
    )
    range_starts = ranges.filter("slice_start <= slice_end").selectExpr(
        *keys, "slice_start AS _time", "false AS _is_row", "slice_end AS _other"
    )
    timeline = checkpoint_to_parquet(
        range_starts.union(
            intervals.selectExpr(*keys, "_to", "true", "_from")
        ).distinct()
    )

    def add_max_range_end(events: DataFrame, groups: RegularGroups) -> DataFrame:
        return groups.scan(
            events,
            ["_time", "_is_row", "_other"],
            _reach=running_max("IF(_is_row, NULL, _other)"),
        )

    overlapping = apply_by_group(timeline, keys, add_max_range_end).filter(
        "_is_row AND _reach >= _other"
    )
    overlapping = overlapping.selectExpr(*keys, "_other AS _from", "_time AS _to")
    return null_safe_join(
        intervals, overlapping, overlapping.columns, "left_semi"
    ).select(*rows.columns)
