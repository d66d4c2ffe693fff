"""Per-language topic modeling in pure Spark SQL.

Each document is a set of words, and each topic is a direction in which word usage deviates from the language average.
Topics are fitted with online spherical k-means under the chi-square metric: they are initialized randomly, and each
step assigns a new mini-batch to them and adds its words to their counts. Fitting therefore uses each document once,
so a document's own words cannot bias its assignment during training. Counts and scores are integers, which makes the
result independent of partitioning.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.sql import aliased_columns
from leadloom.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from leadloom.session import LoopState, checkpoint_to_parquet

WORD_PATTERN = r"[\p{L}\p{M}]{3,}"

_WEIGHT_UNIT = 1_000_000
_TERMS_PER_TASK = 20_000


def learn_topics(
    docs: DataFrame,
    topics: int = 8,
    steps: int = 8,
    min_share: float = 0.002,
    max_share: float = 0.5,
    word_pattern: str = WORD_PATTERN,
    seed: int = 0,
) -> DataFrame:
    """Return every row of ``docs`` with its ``text`` column replaced by a ``topic``.

    Each ``lang``, including null, gets up to ``topics`` topics, numbered from 1 by descending document count. The
    vocabulary consists of the lowercased matches of ``word_pattern`` that occur in ``min_share`` to ``max_share``
    of the language's documents, and in at least two, so it does not grow with the corpus. Texts are read once,
    without truncation. A text with no vocabulary terms, such as a null or empty one, gets topic 0. Ties are broken
    deterministically. Duplicate rows are all counted and get the same topic, and empty input gives empty output.
    Other columns are preserved, except that an existing ``topic`` is overwritten.
    """
    if min(topics, steps) < 1:
        raise ValueError("there must be at least one topic and one step")
    topic_ids = range(1, topics + 1)
    with LoopState() as corpus_state, LoopState() as model_state, LoopState() as rank_state:
        bags = corpus_state.save(
            _build_bags_of_words(docs, word_pattern, steps, seed), partition_by=["step"]
        )
        model = model_state.save(
            _init_random_model(
                _build_vocabulary(bags, min_share, max_share), topic_ids, seed
            )
        )
        vocab_size = model.count()
        num_partitions = max(math.ceil(vocab_size / _TERMS_PER_TASK), 1)

        def maybe_broadcast(model: DataFrame) -> DataFrame:
            return F.broadcast(model) if vocab_size <= MAX_BROADCAST_ROWS else model

        for step in range(1, steps + 1):
            batch = bags.filter(f"step = {step}")
            assigned = batch.join(
                _assign_nearest_topic(batch, maybe_broadcast(model), topic_ids).drop(
                    "language"
                ),
                "row_no",
            )
            batch_terms = _explode_terms(
                assigned.sortWithinPartitions("language"), "topic"
            ).join(maybe_broadcast(model), "term", "left_semi")
            model = model_state.save(
                _with_topic_weights(
                    _update_counts(model, batch_terms, step**2, topic_ids), topic_ids
                ).coalesce(num_partitions)
            )
        assignments = model_state.save(
            _assign_nearest_topic(bags, maybe_broadcast(model), topic_ids)
        )
        ranks = assignments.join(
            broadcast_if_small(rank_state.save(_rank_topics_by_size(assignments))),
            ["language", "topic"],
        )
        labeled = bags.select("row_no", "row").join(ranks, "row_no", "left")
        return checkpoint_to_parquet(
            labeled.selectExpr("row.*", "coalesce(rank, 0) AS topic")
        )


def _build_bags_of_words(
    docs: DataFrame, word_pattern: str, steps: int, seed: int
) -> DataFrame:
    """Return each document's distinct ``terms`` (hashes of language and word) and its training ``step``.

    Rows are sorted by language within each step, so that a task looks up one language's vocabulary at a time.
    """
    passthrough_columns = (
        F.col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name.lower() not in ("text", "topic")
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit(word_pattern), 0)
    batched = docs.select(
        F.struct(*passthrough_columns).alias("row"),
        F.hash("lang").alias("language"),
        F.expr(f"1 + pmod(xxhash64({seed}L, text), {steps}) AS step"),
        "text",
    )
    terms = F.array_distinct(F.transform(words, lambda word: F.hash("language", word)))
    bags = batched.withColumns(
        {"row_no": F.monotonically_increasing_id(), "terms": terms}
    )
    return bags.drop("text").sortWithinPartitions("step", "language")


def _explode_terms(bags: DataFrame, *columns: str) -> DataFrame:
    return bags.select("language", *columns, F.explode("terms").alias("term"))


def _aggregate_by_term(held: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate by ``language`` and ``term``, packed into one BIGINT because Spark groups faster on a single key."""
    grouped = held.groupBy(
        F.expr("shiftleft(bigint(language), 32) | (term & 4294967295) AS key")
    )
    return grouped.agg(*aliased_columns(**aggregates)).selectExpr(
        "int(shiftright(key, 32)) AS language",
        "int(shiftright(shiftleft(key, 32), 32)) AS term",
        *aggregates,
    )


def _build_vocabulary(bags: DataFrame, min_share: float, max_share: float) -> DataFrame:
    """Return the terms whose document frequency within their language is between the given shares."""
    doc_counts = bags.groupBy("language").agg(*aliased_columns(documents="count(*)"))
    doc_freqs = _aggregate_by_term(_explode_terms(bags), holders="count(*)").filter(
        "holders > 1"
    )
    is_in_range = f"holders BETWEEN documents * {float(min_share)}D AND documents * {float(max_share)}D"
    return (
        doc_freqs.join(broadcast_if_small(doc_counts), "language")
        .filter(is_in_range)
        .select("language", "term")
    )


def _init_random_model(vocabulary: DataFrame, topic_ids: range, seed: int) -> DataFrame:
    """Initialize the model with a zero count and a random weight for each term and topic."""
    weights = (f"hash(term, {seed}L, {k}) AS weight_{k}" for k in topic_ids)
    return vocabulary.selectExpr(
        "*", *(f"0L AS count_{k}" for k in topic_ids), *weights
    )


def _assign_nearest_topic(
    bags: DataFrame, model: DataFrame, topic_ids: range
) -> DataFrame:
    """Return the ``language`` and highest-scoring ``topic`` of each ``row_no`` that contains a vocabulary term."""
    weighted = _explode_terms(bags, "row_no").join(model.drop("language"), "term")
    scores = F.array(*(F.sum(f"weight_{k}") for k in topic_ids)).alias("scores")
    scored = weighted.groupBy("row_no", "language").agg(scores)
    return scored.selectExpr(
        "row_no", "language", "int(array_position(scores, array_max(scores))) AS topic"
    )


def _update_counts(
    model: DataFrame, held: DataFrame, batch_weight: int, topic_ids: range
) -> DataFrame:
    """Add the terms in ``held`` to their topics' counts, scaled by ``batch_weight`` to discount earlier batches."""
    count_columns = [f"count_{k}" for k in topic_ids]
    increments = _aggregate_by_term(
        held,
        **{f"count_{k}": f"{batch_weight} * count_if(topic = {k})" for k in topic_ids},
    )
    combined = (
        model.select("language", "term", *count_columns)
        .union(increments)
        .repartition("language")
    )
    return combined.groupBy("language", "term").agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )


def _with_topic_weights(counts: DataFrame, topic_ids: range) -> DataFrame:
    """Add each term's weight per topic: the excess of its topic share over its language share, scaled to unit variance.

    Each window partition holds one language's vocabulary, whose size is bounded by the mean number of terms per
    document divided by ``min_share``.
    """

    def sum_over_language(expression: str) -> str:
        return f"double(sum({expression}) OVER (PARTITION BY language))"

    def weight_expr(k: int) -> str:
        excess = f"try_divide(count_{k} * all_uses, size_{k} * uses) - 1"
        variance = (
            f"greatest(try_divide(square_{k} * all_uses, size_{k} * size_{k}) - 1, 0)"
        )
        return f"coalesce(bigint({_WEIGHT_UNIT} * try_divide({excess}, sqrt({variance}))), 0) AS weight_{k}"

    moments = {"all_uses": sum_over_language("uses")}
    for k in topic_ids:
        moments[f"size_{k}"] = sum_over_language(f"count_{k}")
        moments[f"square_{k}"] = sum_over_language(
            f"CAST(try_divide(pow(count_{k}, 2), uses) AS DECIMAL(28, 6))"
        )
    with_totals = counts.selectExpr(
        "*", " + ".join(f"count_{k}" for k in topic_ids) + " AS uses"
    )
    return with_totals.select("*", *aliased_columns(**moments)).selectExpr(
        *counts.columns, *map(weight_expr, topic_ids)
    )


def _rank_topics_by_size(assignments: DataFrame) -> DataFrame:
    sizes = assignments.groupBy("language", "topic").agg(
        *aliased_columns(documents="count(*)")
    )
    rank = "row_number() OVER (PARTITION BY language ORDER BY documents DESC, topic) AS rank"
    return sizes.selectExpr("language", "topic", rank)
