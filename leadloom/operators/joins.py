"""Join helpers that handle null keys, skewed keys and inputs that outgrow a broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.sql import all_not_null, aliased_columns
from leadloom.session import checkpoint_to_parquet

MAX_BROADCAST_ROWS = 200_000

# Maximum number of 64-bit words in a Bloom filter, which limits its broadcast size to tens of megabytes.
_BLOOM_FILTER_WORDS = 1 << 21


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality. Each join key appears once in the output.

    Also use this when ``left`` may be skewed and ``right`` was just grouped by the join keys. A plain
    join would reuse the aggregation's partitioning, which adaptive query execution cannot split. Null-safe
    keys hash differently, so both sides are shuffled again and a skewed partition can be split.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {
                key: F.expr(f"coalesce({key}, {alias})")
                for key, alias in right_aliases.items()
            }
        )
    return joined.drop(*right_aliases.values())


def broadcast_if_small(rows: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to narrow ``rows`` if their count is within the broadcast limit.

    If given, ``sized_by`` is counted instead and must have at least as many rows.

    Spark overestimates the size of an aggregate of a large table, and would shuffle the other side before
    it has runtime statistics. Above the limit the rows are returned without a hint, for a regular shuffle join.
    """
    is_small = (rows if sized_by is None else sized_by).count() <= MAX_BROADCAST_ROWS
    return F.broadcast(rows) if is_small else rows


def sifted(
    rows: DataFrame, ids: DataFrame, id_column: str, words: int = _BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those whose integer id may be in ``ids`` and those whose id is not.

    Only the first part needs to be shuffled for a join with the ids. The split uses a Bloom filter, so that part
    includes false positives: few up to ten million ids, and nearly all rows beyond a few hundred million.
    """

    def bloom_hash_exprs(key: str) -> list[str]:
        bitmask = " | ".join(
            f"shiftleft(1L, hash(bigint({key}), {seed}) & 63)" for seed in range(3)
        )
        return [f"pmod(xxhash64(bigint({key})), {words}) AS word", f"{bitmask} AS bits"]

    bloom_filter = checkpoint_to_parquet(
        ids.selectExpr(*bloom_hash_exprs(id_column))
        .groupBy("word")
        .agg(*aliased_columns(set_bits="bit_or(bits)"))
    )
    probed = rows.selectExpr("struct(*) AS row", *bloom_hash_exprs(id_column)).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    might_contain = "(set_bits & bits) <=> bits"
    return probed.filter(might_contain).select("row.*"), probed.filter(
        f"NOT {might_contain}"
    ).select("row.*")


def bloom_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Semi-join wide ``rows`` exactly, returning two parts: matches known to have a unique key, and all other matches.

    A Bloom filter drops most unmatched rows. Only the keys of the remaining rows are shuffled, to find duplicates
    and false positives. A second Bloom filter routes the rows with those keys through a join, so the first part is
    never shuffled.
    """
    hash_expr = f"xxhash64({', '.join(keys)}) AS _key_hash"
    lookup = checkpoint_to_parquet(lookup.select(*keys))
    candidates, _ = sifted(
        rows.filter(all_not_null(*keys)).selectExpr("*", hash_expr),
        lookup.selectExpr(hash_expr),
        "_key_hash",
    )
    all_keys = candidates.selectExpr(*keys, "true AS _is_row").union(
        lookup.selectExpr(*keys, "false")
    )
    flagged_keys = all_keys.groupBy(*keys).agg(
        *aliased_columns(_is_unclear="count_if(_is_row) > 1 OR bool_and(_is_row)")
    )
    ambiguous_rows, unique_rows = sifted(
        candidates,
        flagged_keys.filter("_is_unclear").selectExpr(hash_expr),
        "_key_hash",
    )
    return unique_rows.select(*rows.columns), ambiguous_rows.join(
        lookup, list(keys), "left_semi"
    ).select(*rows.columns)
