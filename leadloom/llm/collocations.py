"""Find collocations: phrases that occur far more often than the frequencies of their parts would predict."""

from pyspark.sql import DataFrame

from leadloom.functions.sql import aliased_columns
from leadloom.llm.ngrams import frequent_ngrams
from leadloom.operators.joins import broadcast_if_small
from leadloom.session import checkpoint_to_parquet

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")

# Top-k is first computed in this many hash buckets per language, so no task sorts all of a language's phrases.
_NUM_TOP_K_BUCKETS = 256


def find_collocations(
    docs_df: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    top: int = 2000,
    **ngram_options,
) -> DataFrame:
    """Return the ``top`` phrases of 2 to ``max_words`` words per language from ``doc_id, lang, text`` rows.

    Returns ``lang, rank, phrase, a, l, r, n, score``. ``a`` is the phrase count, at least ``min_count``, and ``n`` is the
    language's total word count. ``l`` and ``r`` are the counts of the left and right parts when the phrase is split in
    two. ``score`` is ``floor(1000 a n / (l r))`` for the lowest-scoring split, taking the first on ties. A phrase is
    dropped if a longer phrase containing it accounts for at least ``absorbed_percent`` of its occurrences. Score ties
    are broken by descending ``a``, then by the phrase's UTF-8 byte order.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are counted, texts are never truncated,
    and a table or language without frequent phrases produces no rows. Other columns are ignored. ``ngram_options`` is
    passed to ``frequent_ngrams``.
    """
    counts_df = checkpoint_to_parquet(
        frequent_ngrams(docs_df, min_count, max_words, **ngram_options)
    )
    return _top_phrases(score_phrases(counts_df, absorbed_percent), top).select(
        *COLUMNS
    )


def score_phrases(counts_df: DataFrame, absorbed_percent: int = 100) -> DataFrame:
    """Score the phrases from ``frequent_ngrams`` not subsumed by a longer one. Their parts are always frequent too."""
    word_totals_df = counts_df.filter("phrase = ''").selectExpr("lang", "count AS n")
    candidates_df = counts_df.selectExpr(
        "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS words"
    )
    splits_df = (
        candidates_df.filter("words > 1")
        .selectExpr("*", "explode(sequence(1, words - 1)) AS k")
        .selectExpr(
            "*",
            "substring_index(phrase, ' ', k) AS head",
            "substring_index(phrase, ' ', k - words) AS tail",
        )
        .join(
            counts_df.selectExpr("lang", "phrase AS head", "count AS l"),
            ["lang", "head"],
        )
        .join(
            counts_df.selectExpr("lang", "phrase AS tail", "count AS r"),
            ["lang", "tail"],
        )
        .join(broadcast_if_small(word_totals_df), "lang")
    )
    # A precision of 17 fits any count and keeps the products within the 38-digit decimal limit.
    a, n, left, right = (f"CAST({column} AS DECIMAL(17, 0))" for column in "anlr")
    score = f"({a} * {n} * 1000) DIV ({left} * {right})"
    min_scores_df = splits_df.groupBy("lang", "phrase", "a", "n").agg(
        *aliased_columns(cut=f"min(struct({score} AS score, k, l, r))")
    )

    # Checking one-word extensions is enough: any longer containing phrase includes one and is no more frequent than it.
    subphrases = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"
    subphrases_df = candidates_df.filter("words > 2").selectExpr(
        "lang", "a", f"{subphrases} AS phrase"
    )
    max_extension_counts_df = subphrases_df.groupBy("lang", "phrase").agg(
        *aliased_columns(longer="max(a)")
    )
    return (
        min_scores_df.join(max_extension_counts_df, ["lang", "phrase"], "left")
        .filter(f"longer IS NULL OR 100 * longer < {absorbed_percent} * a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def _top_phrases(scored_df: DataFrame, top: int) -> DataFrame:
    for partition_keys in (
        f"lang, pmod(xxhash64(phrase), {_NUM_TOP_K_BUCKETS})",
        "lang",
    ):
        rank = f"bigint(row_number() OVER (PARTITION BY {partition_keys} ORDER BY score DESC, a DESC, phrase)) AS rank"
        scored_df = (
            scored_df.drop("rank").selectExpr("*", rank).filter(f"rank <= {top}")
        )
    return scored_df
