import random
from functools import reduce

import pytest

from leadloom import plain_sql
from leadloom.llm import jobs
from leadloom.llm.exact_dedup import (
    POLYNOMIALS,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from leadloom.llm.rows import sifted
from tests.helpers import assert_same_rows, connect_duckdb, collect_rows
from tests.llm.helpers import DOCS_SCHEMA, generate_text, table


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunked_fingerprint_matches_full_text_fingerprint(spark, chunk_bytes):
    texts = [
        "",
        "A",
        "Ünïcode 😀 across chunks",
        "\0\0a",
        generate_text(random.Random(1), 300),
    ]

    def reference_fingerprint(data: bytes) -> list[int]:
        return [
            len(data),
            *(
                reduce(lambda acc, byte: (acc * base + byte) % prime, data, 0)
                for base, prime in POLYNOMIALS
            ),
        ]

    fingerprints_df = compute_fingerprints(
        table(spark, DOCS_SCHEMA, list(enumerate(texts))), True, chunk_bytes
    )
    assert collect_rows(fingerprints_df) == [
        (index, reference_fingerprint(text.encode().lower()))
        for index, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "polynomials", [POLYNOMIALS, [(1, 2)]], ids=["strong", "colliding"]
)
def test_duplicate_groups_match_brute_force_despite_fingerprint_collisions(
    spark, polynomials
):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aAbéÉ", k=rng.randrange(6))) for _ in range(400)] + [
        None,
        "Hot copy",
    ] * 100
    ids_by_text: dict[bytes, list[int]] = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault((text or "").encode().lower(), []).append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(
        table(spark, DOCS_SCHEMA, list(enumerate(texts))),
        chunk_bytes=3,
        polynomials=polynomials,
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_dedup_preserves_columns_and_handles_duplicate_and_null_ids(spark):
    long_text = "long text " * 300_000
    rows = [
        (1, long_text),
        (2, long_text.upper()),
        (3, long_text[:-1] + "!"),
        (4, "a"),
        (4, "a"),
        (5, "b"),
        (5, "c"),
        (None, "a"),
    ]
    docs_df = table(spark, DOCS_SCHEMA, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_rows(deduped_df, "doc_id", "right(text, 2)") == [
        (None, "a"),
        (2, "T "),
        (3, "t!"),
        (4, "a"),
        (5, "c"),
    ]


@pytest.mark.parametrize(
    "words, most_doubtful", [(1 << 21, 1010), (4, 10_001)], ids=["roomy", "saturated"]
)
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    spark, words, most_doubtful
):
    docs_df = table(
        spark, DOCS_SCHEMA, [(doc_id, None) for doc_id in (None, *range(10_000))]
    )
    candidates_df, unmatched_df = sifted(
        docs_df,
        spark.range(0, 10_000, 10).selectExpr("int(id) AS doc_id"),
        "doc_id",
        words,
    )
    assert (
        candidates_df.filter("doc_id % 10 = 0").count() == 1000
        and candidates_df.count() <= most_doubtful
    )
    assert collect_rows(candidates_df.union(unmatched_df)) == collect_rows(docs_df)


def test_supports_case_sensitive_matching_and_empty_input(spark):
    assert (
        collect_rows(
            find_exact_duplicates(
                table(spark, DOCS_SCHEMA, [(1, "a"), (2, "A")]), fold_case=False
            ),
            "kept",
        )
        == [(True,)] * 2
    )
    assert collect_rows(find_exact_duplicates(table(spark, DOCS_SCHEMA, []))) == []


def test_job_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = (
        connect_duckdb(data_dir)
        .sql(plain_sql.build_statement("exact_duplicates"))
        .fetchall()
    )
    assert_same_rows(collect_rows(jobs.exact_duplicates(spark, data_dir)), expected)
