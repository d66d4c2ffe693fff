"""Sample a corpus to match target token shares across several columns at once, using only Spark SQL.

Token counts are aggregated into cells, one per combination of, for example, source, language and topic. Iterative
proportional fitting (raking) then scales the cells' sampling rates to each column's targets in turn until
they converge. Each document is sampled at its cell's rate.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.sql import literal, aliased_columns
from leadloom.operators.joins import broadcast_if_small
from leadloom.session import LoopState, checkpoint_to_parquet

# Lowercase keywords used to infer a topic for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": ("://", " = ", "_key"),
    "contact": ("@", "phone"),
}

_CELLS_PER_TASK = 1_000_000
_SWEEPS_PER_JOB = 5


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one column. Null is treated as a regular value.

    Values listed in ``shares`` get the given share. The remainder up to 1 is split among the other values in
    proportion to their token counts raised to ``exponent``: 1 keeps their natural proportions and 0 makes them
    uniform. The shares of the values that have tokens are then normalized to sum to 1.
    """

    column: str
    shares: Mapping[str | int | None, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(share < 0 for share in self.shares.values()):
            raise ValueError(f"the shares of {self.column} cannot be negative")


def word_count(text_column: str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a token count that needs no tokenizer."""
    return F.expr(rf"CAST(coalesce(regexp_count({text_column}, '\\S+'), 0) AS BIGINT)")


def topic_from_keywords(
    text_column: str = "text",
    keywords_by_topic: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
    default: str = "general",
) -> Column:
    """Return the first topic with a keyword in the text, or ``default`` if none matches."""
    when_clauses = (
        f"WHEN {' OR '.join(f'contains(lowered, {literal(keyword)})' for keyword in keywords)} THEN {literal(topic)}"
        for topic, keywords in keywords_by_topic.items()
    )
    return F.expr(
        f"transform(array(lower({text_column})), lowered -> CASE {' '.join(when_clauses)} ELSE {literal(default)} END)[0]"
    )


def rake_sampling_rates(
    docs: DataFrame,
    margins: Sequence[Margin],
    budget: float = 0.5,
    max_epochs: float = 1.0,
    tolerance: float = 1e-4,
    max_sweeps: int = 100,
) -> DataFrame:
    """Return ``tokens`` (the sum of ``n_tokens``) and a sampling ``rate`` for each ``cell`` of the margin columns.

    The target sample size is ``budget`` times the corpus's token count, and rates are capped at ``max_epochs``.
    Fitting stops when the expected sample changes by less than ``tolerance`` of its size. Targets that conflict
    or need more epochs are met as closely as possible, with priority given to the last margin. ``miss`` is the
    residual error: the largest relative deviation of any of the cell's values from its target.

    Null and negative token counts are treated as 0, duplicate rows are all counted, empty input returns no cells,
    and other columns are ignored.
    """
    value_columns = [f"value_{index}" for index in range(len(margins))]
    doc_tokens = docs.select(
        _cell_key(margins).alias("cell"),
        F.expr("greatest(CAST(n_tokens AS BIGINT), 0) AS tokens"),
    )
    cells = checkpoint_to_parquet(
        doc_tokens.groupBy("cell")
        .agg(*aliased_columns(tokens="sum(tokens)"))
        .select("cell.*", "tokens")
    )
    num_cells, total_tokens = cells.agg(
        *aliased_columns(cells="count(*)", tokens="coalesce(sum(tokens), 0)")
    ).first()
    num_partitions = max(math.ceil(num_cells / _CELLS_PER_TASK), 1)
    cells = cells.coalesce(num_partitions)

    def expected_tokens_sql(value_column: str) -> str:
        return f"sum(tokens * rate) OVER (PARTITION BY {value_column})"

    rates = cells.selectExpr("*", f"{float(min(budget, max_epochs))}D AS rate")
    for margin, value_column in zip(margins, value_columns):
        targets = _target_token_counts(
            cells, margin, value_column, budget * total_tokens
        )
        rates = rates.join(targets, F.expr(f"{value_column} <=> value"), "left").drop(
            "value"
        )
    state = LoopState()
    rates = state.save(rates)
    for _ in range(math.ceil(max_sweeps / _SWEEPS_PER_JOB)):
        rates = rates.coalesce(num_partitions).withColumn("earlier_rate", F.col("rate"))
        for value_column in value_columns * _SWEEPS_PER_JOB:
            scaled_rate = f"rate * coalesce(try_divide({value_column}_target, {expected_tokens_sql(value_column)}), 1)"
            rates = rates.withColumn(
                "rate", F.expr(f"least({scaled_rate}, {float(max_epochs)}D)")
            )
        rates = state.save(rates)
        token_delta = (
            rates.agg(
                *aliased_columns(
                    moved="coalesce(sum(tokens * abs(rate - earlier_rate)), 0)"
                )
            )
            .first()
            .moved
        )
        if token_delta <= tolerance * budget * total_tokens:
            break
    relative_errors = (
        f"abs(try_divide({expected_tokens_sql(value_column)}, {value_column}_target) - 1)"
        for value_column in value_columns
    )
    return rates.selectExpr(
        f"struct({', '.join(value_columns)}) AS cell",
        "tokens",
        "round(rate, 12) AS rate",
        f"greatest(0D, {', '.join(relative_errors)}) AS miss",
    )


def _target_token_counts(
    cells: DataFrame, margin: Margin, value_column: str, sample_tokens: float
) -> DataFrame:
    """Return the target token count in the sample for each ``value`` that has tokens."""
    when_clauses = (
        f"WHEN value <=> {literal(key)} THEN {float(share)}D"
        for key, share in margin.shares.items()
    )
    totals = (
        cells.groupBy(F.col(value_column).alias("value"))
        .agg(*aliased_columns(tokens="sum(tokens)"))
        .filter("tokens > 0")
    )
    weights = totals.selectExpr(
        "value",
        f"CASE WHEN false THEN 0D {' '.join(when_clauses)} END AS share",
        f"pow(tokens, {float(margin.exponent)}D) AS claim",
    )
    explicit_share, unlisted_weight = weights.agg(
        *aliased_columns(
            given="coalesce(sum(share), 0)",
            claimed="coalesce(sum(claim) FILTER (WHERE share IS NULL), 0)",
        )
    ).first()
    remaining_share = (
        max(1 - math.fsum(margin.shares.values()), 0.0) if unlisted_weight else 0.0
    )
    share_sql = f"coalesce(share, claim * {remaining_share / (unlisted_weight or 1)}D)"
    return weights.selectExpr(
        "value",
        f"{share_sql} * {sample_tokens / (explicit_share + remaining_share or 1)}D AS {value_column}_target",
    )


def draw(
    docs: DataFrame, margins: Sequence[Margin], rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Add each row's number of sampled ``copies`` and its cell's ``rate`` and ``miss``, replacing any such columns.

    A rate of 2.3 gives two copies, plus a third with probability 0.3. The random value is a hash of ``seed`` and
    ``doc_id``, so task retries are deterministic, and rows with the same id, or with a null id, get the same
    value. Rows whose cell has no rate get a rate of 0.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _cell_key(margins).alias("cell")
    )
    docs_with_rates = keyed_docs.join(
        broadcast_if_small(rates.select("cell", "rate", "miss")), "cell", "left"
    ).fillna(0, "rate")
    uniform_sql = f"shiftrightunsigned(xxhash64({seed}L, CAST(row.doc_id AS STRING)), 11) / {float(1 << 53)}D"
    passthrough_columns = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("rate", "copies", "miss")
    )
    return docs_with_rates.select(
        *passthrough_columns,
        "rate",
        F.expr(f"floor(rate) + CAST({uniform_sql} < rate % 1 AS INT) AS copies"),
        "miss",
    )


def explode_copies(sampled_docs: DataFrame) -> DataFrame:
    """Repeat each row returned by ``draw`` ``copies`` times."""
    return sampled_docs.selectExpr(
        "inline(array_repeat(struct(*), CAST(copies AS INT)))"
    )


def _cell_key(margins: Sequence[Margin]) -> Column:
    return F.struct(
        *(
            F.col(margin.column).alias(f"value_{index}")
            for index, margin in enumerate(margins)
        )
    )
