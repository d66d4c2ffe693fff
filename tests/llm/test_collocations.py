import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadloom import plain_sql
from leadloom.llm import jobs
from leadloom.llm.collocations import find_collocations, score_phrases
from leadloom.llm.ngrams import compute_fingerprints, frequent_ngrams, tokenize_block
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    explain_plan,
    collect_rows,
)
from tests.llm.helpers import table

DOCS_SCHEMA = "doc_id BIGINT, lang STRING, text STRING"


def generate_corpus() -> list[tuple]:
    rng = random.Random(3)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "😀",
        "x\xa0y",
        "\0",
        "new York",
        "of the same old kind again",
        "z",
    ]
    separators = [*" " * 12, "\t", "  ", *".,;:!?\n\v\f\r"]

    def random_text(length: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(length)
        )

    rows = [
        (
            doc_id,
            rng.choice(["en", "de", "", "und", None]),
            random_text(rng.randrange(40)),
        )
        for doc_id in range(150)
    ]
    edge_cases = [
        (1, "en", None),
        (2, "xx", ""),
        (3, "yy", " .. "),
        (4, "en", random_text(3000)),
        (5, "zz", "la " * 2000),
    ]
    return rows + edge_cases + [(None, "de", "Hot copy here")] * 60


def reference_ngram_counts(rows: list[tuple]) -> Counter:
    counts = Counter()
    for _, lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + 5, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return counts


def reference_ranking(
    counts: Counter, min_count: int, absorbed_percent: int, top: int
) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and " " in key[1]
    }
    scored_by_lang = {}
    for (lang, phrase), phrase_count in candidates.items():
        containing_counts = (
            freq
            for (other_lang, text), freq in candidates.items()
            if other_lang == lang and f" {phrase} " in f" {text} "
        )
        if (
            sum(
                100 * freq >= absorbed_percent * phrase_count
                for freq in containing_counts
            )
            == 1
        ):
            words, n_tokens = phrase.split(" "), counts[lang, ""]
            split_counts = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * phrase_count * n_tokens // (pair[0] * pair[1]),
            )
            scored_by_lang.setdefault(lang, []).append(
                (
                    phrase,
                    phrase_count,
                    left,
                    right,
                    n_tokens,
                    1000 * phrase_count * n_tokens // (left * right),
                )
            )
    return [
        (lang, rank, *row)
        for lang, rows in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))[:top], 1
        )
    ]


def test_ngram_fingerprints_are_position_independent():
    def fingerprint_last_trigram(*texts: bytes) -> int:
        *_, (_, fingerprints) = compute_fingerprints(
            tokenize_block(pa.chunked_array([texts])), 3, 2**62
        )
        return fingerprints[-1]

    assert (
        fingerprint_last_trigram(b"a b c")
        == fingerprint_last_trigram(b"other words", b"x, y A\tb  C.")
        != fingerprint_last_trigram(b"b a c")
    )
    assert np.array_equal(
        tokenize_block(pa.chunked_array([[b"a b c. d", b"e f"]])).room,
        [3, 2, 1, 1, 2, 1],
    )


@pytest.mark.parametrize(
    "tuning", [{}, {"block_bytes": 900, "slot_bits": 2}], ids=["whole", "colliding"]
)
def test_counts_match_brute_force_despite_fingerprint_collisions(spark, tuning):
    rows = generate_corpus()
    ngrams_df = frequent_ngrams(table(spark, DOCS_SCHEMA, rows), 4, **tuning)
    assert_same_rows(
        ngrams_df.collect(),
        [
            (*key, count)
            for key, count in reference_ngram_counts(rows).items()
            if count >= 4
        ],
    )
    assert "ReusedExchange" in explain_plan(ngrams_df)


@pytest.mark.parametrize("absorbed_percent, top", [(100, 2000), (60, 7)])
def test_ranking_matches_brute_force(spark, absorbed_percent, top):
    rows = generate_corpus()
    collocations_df = find_collocations(
        table(spark, DOCS_SCHEMA, rows),
        5,
        absorbed_percent=absorbed_percent,
        top=top,
        block_bytes=5000,
    )
    assert_same_rows(
        collect_rows(collocations_df),
        reference_ranking(reference_ngram_counts(rows), 5, absorbed_percent, top),
    )


def test_scores_are_exact_beyond_64_bits(spark):
    n_tokens = 90_000_000_000_007
    left = 3_000_000_000_001
    right = 7_000_000_000_003
    phrase_count = 2_333_333_333_335
    counts = [
        ("en", "", n_tokens),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", phrase_count),
    ]
    scored_df = score_phrases(
        make_df(spark, "lang STRING, phrase STRING, count BIGINT", counts)
    )
    assert collect_rows(scored_df, "score") == [
        (1000 * phrase_count * n_tokens // (left * right),)
    ]


def test_empty_input_returns_no_phrases(spark):
    assert collect_rows(find_collocations(table(spark, DOCS_SCHEMA, []))) == []


def test_job_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = (
        connect_duckdb(data_dir)
        .sql(plain_sql.build_statement("top_collocations"))
        .fetchall()
    )
    assert expected
    assert_same_rows(collect_rows(jobs.top_collocations(spark, data_dir)), expected)
