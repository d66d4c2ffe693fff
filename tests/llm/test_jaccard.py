import random
from fractions import Fraction
from itertools import combinations

import pytest

from leadloom import plain_sql
from leadloom.llm import jaccard, jobs
from leadloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
    find_similar_pairs,
)
from tests.helpers import assert_same_rows, connect_duckdb, collect_rows
from tests.llm.helpers import (
    DOCS_SCHEMA,
    generate_text,
    reference_connected_components,
    table,
)


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(3)
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate texts by mutating earlier ones, so many pairs are near the threshold, then add edge cases."""
    rng = random.Random(seed)
    shared_passage = generate_text(rng, 40)
    texts = [
        generate_text(rng, rng.randint(8, 150)) + f" {shared_passage}" * (index % 2)
        for index in range(12)
    ]
    for _ in range(260):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
    edge_cases = [
        None,
        "",
        " \t\n",
        "",
        "One",
        "one",
        "one two",
        "two one",
        "É a",
        "é a",
        "a\xa0b",
        "a\x0bb",
        "a b",
        "x " * 99,
    ]
    return texts + edge_cases + ["x x x x x", "x x x x"]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(
            0.5, width=2, max_matches=3, common_from=10, entries_per_tile=4
        ),
    ],
    ids=["default", "split"],
)
def test_pairs_and_clusters_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(similarity.width)
    shingle_sets = [reference_shingles(text, similarity.width) for text in texts]
    expected_pairs = [
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and b
        and Fraction(len(a & b), len(a | b)) >= Fraction(str(similarity.threshold))
    ]
    component_ids = reference_connected_components(
        range(len(shingle_sets)), [pair[:2] for pair in expected_pairs]
    )
    representatives = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]

    docs_df = table(spark, DOCS_SCHEMA, list(enumerate(texts))).coalesce(2)
    clusters_df = find_near_duplicate_clusters(docs_df, similarity)
    assert collect_rows(clusters_df) == [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = find_similar_pairs(docs_df, similarity)
    assert collect_rows(members_df, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert_same_rows(
        collect_rows(pairs_df),
        [
            pair
            for pair in expected_pairs
            if (representatives[pair[0]], representatives[pair[1]]) == pair[:2]
        ],
    )


def test_dedup_uses_inclusive_threshold_and_handles_edge_cases(spark):
    words = [f"w{index}" for index in range(15)]
    long_text = generate_text(random.Random(1), 200_000)
    rows = [
        (1, " ".join(words[:12])),
        (2, " ".join(words[:14])),
        (3, " ".join(words[2:15])),
        (None, long_text),
    ]
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        rows
        + [
            (-5, long_text),
            (6, long_text + " more"),
            (7, "twice"),
            (7, "twice"),
            (8, None),
            (9, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_rows(deduped_df, "doc_id") == [
        (None,),
        (-5,),
        (1,),
        (3,),
        (7,),
        (8,),
        (9,),
    ]


def test_prefix_is_extended_only_when_it_prunes_candidates(spark):
    def make_bundle(doc_freq: int, weight: int, offset: int) -> dict:
        return {"holders": doc_freq, "weight": weight, "before": offset}

    profiles_df = table(
        spark,
        "doc_id INT, size BIGINT, unshared BIGINT, bundles ARRAY<STRUCT<holders: INT, weight: BIGINT, before: BIGINT>>",
        [
            (1, 100, 0, [make_bundle(2, 21, 0), make_bundle(1_000_000, 79, 21)]),
            (2, 100, 0, [make_bundle(50, 1, offset) for offset in range(100)]),
        ],
    )
    assert collect_rows(
        profiles_df, "doc_id", jaccard._optimal_match_count(SimilarityConfig())
    ) == [(1, 1), (2, 8)]


def test_empty_input_returns_no_clusters(spark):
    assert (
        collect_rows(find_near_duplicate_clusters(table(spark, DOCS_SCHEMA, []))) == []
    )


def test_job_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = (
        connect_duckdb(data_dir)
        .sql(plain_sql.build_statement("near_duplicates"))
        .fetchall()
    )
    assert_same_rows(collect_rows(jobs.near_duplicates(spark, data_dir)), expected)
