"""Grouped aggregations and window functions that stay parallel under data skew.

A Spark window sorts each group in a single task. ``apply_by_group`` therefore samples the data first
to find hot groups, which exceed the average partition size. Regular groups are shuffled once, and
their aggregates and windows need no further shuffle. Hot groups are aggregated as usual, with
map-side combining, and their windows run over range-partitioned chunks, each corrected by a one-row
summary of the surrounding chunks. Both paths produce the same result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.sql import aliased_columns, is_in, struct
from leadloom.operators.joins import null_safe_join
from leadloom.session import checkpoint, checkpoint_with_metrics, get_shuffle_partitions

# Session config key and default for the minimum row count at which a group is worth splitting.
MIN_HOT_ROWS_CONF = "spark.leadloom.minHotGroupRows"
_DEFAULT_MIN_HOT_ROWS = 100_000

# Expected number of sampled rows for the smallest group that can be hot.
_TARGET_SAMPLE_ROWS = 100

# Chunk summaries are broadcast up to this size, measured as JSON, and shuffled above it.
MAX_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed into four SQL expression templates.

    ``within`` is its value inside a chunk. ``summary`` aggregates a chunk to ``{summary}``, ``across``
    combines the summaries of the group's other chunks into ``{across}``, and ``merged`` combines
    ``{within}`` and ``{across}`` into the value over the whole group.
    """

    within: str
    summary: str
    across: str
    merged: str

    def value(self, window_specs: dict[str, str], across: str) -> str:
        return self.merged.format(
            within=self.within.format(**window_specs), across=across
        )


_SUM_MERGE_TEMPLATE = "coalesce({within} + {across}, {within}, {across})"


def position() -> ChunkedWindowFunction:
    """Return the 1-based row number within the group."""
    return ChunkedWindowFunction(
        "CAST(row_number() OVER {ordered} AS BIGINT)",
        "count(*)",
        "sum({summary}) OVER {before}",
        _SUM_MERGE_TEMPLATE,
    )


def _build_running_aggregate(
    agg_function: str, value: str, merge_template: str
) -> ChunkedWindowFunction:
    agg_expr = f"{agg_function}({value})"
    return ChunkedWindowFunction(
        agg_expr + " OVER {so_far}",
        agg_expr,
        agg_function + "({summary}) OVER {before}",
        merge_template,
    )


def running_sum(value: str) -> ChunkedWindowFunction:
    """Sum ``value`` over the current row and all preceding rows."""
    return _build_running_aggregate("sum", value, _SUM_MERGE_TEMPLATE)


def running_min(value: str) -> ChunkedWindowFunction:
    return _build_running_aggregate("min", value, "least({within}, {across})")


def running_max(value: str) -> ChunkedWindowFunction:
    return _build_running_aggregate("max", value, "greatest({within}, {across})")


def remaining_sum(value: str) -> ChunkedWindowFunction:
    """Sum ``value`` over the current row and all following rows."""
    return ChunkedWindowFunction(
        f"sum({value}) OVER {{from_here}}",
        f"sum({value})",
        "sum({summary}) OVER {after}",
        _SUM_MERGE_TEMPLATE,
    )


def group_sum(value: str) -> ChunkedWindowFunction:
    """Sum ``value`` over the whole group."""
    return ChunkedWindowFunction(
        f"sum({value}) OVER {{whole}}",
        f"sum({value})",
        "sum({summary}) OVER {whole}",
        "coalesce({across}, {within})",
    )


def _build_offset_function(
    offset_function: str, edge: str, value: str
) -> ChunkedWindowFunction:
    struct_expr = f"named_struct('value', {value})"
    return ChunkedWindowFunction(
        f"{offset_function}({struct_expr}) OVER {{ordered}}",
        f"{edge}({struct_expr}, {{order}})",
        offset_function + "({summary}) OVER {ordered}",
        "coalesce({within}, {across}).value",
    )


def previous(value: str) -> ChunkedWindowFunction:
    """Return ``value`` from the previous row (``lag``), or null for a group's first row."""
    return _build_offset_function("lag", "max_by", value)


def following(value: str) -> ChunkedWindowFunction:
    """Return ``value`` from the next row (``lead``), or null for a group's last row."""
    return _build_offset_function("lead", "min_by", value)


def _build_window_specs(keys: Sequence[str], order: Sequence[str]) -> dict[str, str]:
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    asc_spec = f"{partition_clause} ORDER BY {', '.join(order)}"
    # Spark recomputes UNBOUNDED FOLLOWING frames for every row, so use preceding frames in reverse order instead.
    desc_spec = (
        f"{partition_clause} ORDER BY {', '.join(f'{column} DESC' for column in order)}"
    )
    return {
        "order": struct(*order),
        "whole": f"({partition_clause})",
        "ordered": f"({asc_spec})",
        "so_far": f"({asc_spec} ROWS UNBOUNDED PRECEDING)",
        "before": f"({asc_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "from_here": f"({desc_spec} ROWS UNBOUNDED PRECEDING)",
        "after": f"({desc_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    }


@dataclass(frozen=True)
class RegularGroups:
    """Groups that each fit in one task, such as those with at most one row per calendar day."""

    keys: Sequence[str]

    def scan(
        self, df: DataFrame, order: Sequence[str], **functions: ChunkedWindowFunction
    ) -> DataFrame:
        """Add one column per window function, evaluated per group in ascending ``order``, which must have no ties."""
        window_specs = _build_window_specs(self.keys, order)
        return df.selectExpr(
            "*",
            *(
                f"{function.value(window_specs, 'NULL')} AS {name}"
                for name, function in functions.items()
            ),
        )


class HotGroups(RegularGroups):
    """A small number of skewed groups, each too large for one task."""

    def scan(
        self, df: DataFrame, order: Sequence[str], **functions: ChunkedWindowFunction
    ) -> DataFrame:
        # Range boundaries are sampled, so checkpoint to ensure both consumers see the same chunks.
        partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *self.keys, *order
        )
        chunks_df = checkpoint(
            partitioned_df.selectExpr("*", "spark_partition_id() AS _chunk")
        )
        chunk_keys = [*self.keys, "_chunk"]
        within_specs = _build_window_specs(chunk_keys, order)
        across_specs = _build_window_specs(self.keys, ["_chunk"])

        summary_exprs = {}
        across_exprs = []
        output_exprs = []
        for name, function in functions.items():
            temp_column = f"_{name}"
            summary_exprs[temp_column] = function.summary.format(**within_specs)
            across_exprs.append(
                f"{function.across.format(summary=temp_column, **across_specs)} AS {temp_column}"
            )
            output_exprs.append(
                f"{function.value(within_specs, temp_column)} AS {name}"
            )

        # At most two rows per shuffle partition, but each may contain an entire adjacent row.
        corrections_df, metrics = checkpoint_with_metrics(
            chunks_df.groupBy(*chunk_keys)
            .agg(*aliased_columns(**summary_exprs))
            .selectExpr(*chunk_keys, *across_exprs),
            size="coalesce(sum(octet_length(to_json(struct(*)))), 0)",
        )
        if metrics["size"] <= MAX_BROADCAST_BYTES:
            chunks_df = chunks_df.repartitionById(
                get_shuffle_partitions(df.sparkSession), "_chunk"
            )
            corrections_df = F.broadcast(corrections_df)
        return null_safe_join(chunks_df, corrections_df, chunk_keys).selectExpr(
            *df.columns, *output_exprs
        )


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the key hashes of groups above the average partition size, at most one per shuffle partition."""
    return _estimate_group_sizes(df, keys)[1]


def _estimate_group_sizes(
    df: DataFrame, keys: Sequence[str]
) -> tuple[float, list[int]]:
    """Return the estimated total row count and the key hashes of the hot groups, from a single sample."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_CONF, None) or _DEFAULT_MIN_HOT_ROWS)
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, _TARGET_SAMPLE_ROWS / min_rows)
    sample_df = df.sample(fraction, seed=0).selectExpr(f"{_key_hash(keys)} AS hash")
    large_groups_expr = f"collect_list(struct(count, hash)) FILTER (WHERE count >= {min_rows * fraction})"
    agg_columns = aliased_columns(
        sampled="coalesce(sum(count), 0)",
        largest=f"slice(sort_array({large_groups_expr}, false), 1, {num_partitions})",
    )
    sample_size, largest_groups = (
        sample_df.groupBy("hash").count().agg(*agg_columns).first()
    )
    return sample_size / fraction, [
        group["hash"]
        for group in largest_groups
        if group["count"] > sample_size / num_partitions
    ]


def apply_by_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, RegularGroups], DataFrame],
    sized_by: DataFrame | None = None,
    rows_per_task: float = math.inf,
) -> DataFrame:
    """Apply ``transform`` to regular and hot groups separately. It must process each group independently.

    If ``df`` is expensive to compute, pass its stored source table as ``sized_by`` to sample that instead.
    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions. If ``transform``
    holds its rows in memory, set ``rows_per_task`` to partition the regular groups by row count instead.
    """
    estimated_rows, hot_hashes = _estimate_group_sizes(
        df if sized_by is None else sized_by, keys
    )
    required_tasks = math.ceil(estimated_rows / rows_per_task)
    partition_args = (
        [max(required_tasks, df.sparkSession.sparkContext.defaultParallelism)]
        if required_tasks > 1
        else []
    )
    if not hot_hashes:
        return transform(df.repartition(*partition_args, *keys), RegularGroups(keys))
    is_hot = is_in(_key_hash(keys), hot_hashes)
    regular_df = transform(
        df.filter(f"NOT {is_hot}").repartition(*partition_args, *keys),
        RegularGroups(keys),
    )
    return regular_df.unionByName(transform(df.filter(is_hot), HotGroups(keys)))


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a column ``name`` with consecutive 1-based row numbers within each group."""
    return apply_by_group(
        df,
        keys,
        lambda subset_df, groups: groups.scan(subset_df, order, **{name: position()}),
        sized_by,
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
