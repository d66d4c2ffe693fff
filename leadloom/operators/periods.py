"""Validity periods (a type 2 slowly changing dimension) from dated observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadloom.functions.sql import struct
from leadloom.operators.groups import (
    RegularGroups,
    following,
    group_sum,
    position,
    previous,
)


def build_scd2_periods(
    observations: DataFrame,
    groups: RegularGroups,
    time_column: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Collapse consecutive observations with equal ``tracked_columns`` into one row per validity period.

    Expects at most one observation per group and ``time_column`` value.

    Returns the keys, a 1-based ``version_no``, the tracked columns, ``valid_from``, ``valid_to`` (exclusive,
    null for the current period) and the number of ``observations``.
    """
    state = struct(*tracked_columns)
    with_previous = groups.scan(
        observations,
        [time_column],
        _before=previous(state),
        _place=position(),
        _size=group_sum("1"),
    )
    period_starts = with_previous.filter(f"NOT {state} <=> _before").drop("_before")
    periods = groups.scan(
        period_starts,
        [time_column],
        version_no=position(),
        valid_to=following(time_column),
        _end=following("_place"),
    )
    return periods.selectExpr(
        *groups.keys,
        "CAST(version_no AS INT) AS version_no",
        *tracked_columns,
        f"{time_column} AS valid_from",
        "valid_to",
        "coalesce(_end, _size + 1) - _place AS observations",
    )
