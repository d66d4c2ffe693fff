import hashlib
import random
import re

import pytest
from pyspark.errors import PythonException

from leadloom import plain_sql
from leadloom.llm import jobs
from leadloom.llm.infilling import (
    WORD_TOKEN,
    Sentinels,
    fill_in_middle,
    restore_original_text,
)
from tests.helpers import assert_same_rows, connect_duckdb, explain_plan, collect_rows
from tests.llm.helpers import DOCS_SCHEMA, table


def reference_infilling_example(doc_id: int | None, text: str | None) -> tuple:
    """Build the expected fill-in-the-middle example for one document from its full token list."""
    text = text or ""
    digest = hashlib.sha256(
        f"42:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    tokens = re.findall(WORD_TOKEN, text)
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, text, text
    middle_start, middle_end = sorted(
        value % (len(tokens) + 1) for value in hash_values[:2]
    )
    prefix, middle, suffix = map(
        "".join,
        [tokens[:middle_start], tokens[middle_start:middle_end], tokens[middle_end:]],
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if hash_values[3] % 100 < 80
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        doc_id,
        len(tokens),
        form,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


def test_examples_match_reference_and_round_trip(spark):
    rng = random.Random(1)
    fragments = [*" \t\n\v\f\r\xa0 <>PSMé😀\0", "word", "<P", "S>", "  "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(-300, 300)
    ]
    edge_cases = [None, "", " ", "a <M> b", "one", "😀 long\n" * 40_000 + " " * 100_000]
    rows += [
        (doc_id, text)
        for doc_id in (None, 1, 1, 2, 3, 2**63 - 1)
        for text in edge_cases
    ]
    expected = [reference_infilling_example(*row) for row in rows]
    assert {example[2] for example in expected} == {"plain", "psm", "spm"}
    assert_same_rows(
        collect_rows(
            restore_original_text(fill_in_middle(table(spark, DOCS_SCHEMA, rows)))
        ),
        expected,
    )
    assert (
        collect_rows(
            restore_original_text(fill_in_middle(table(spark, DOCS_SCHEMA, [])))
        )
        == []
    )


def test_supports_custom_token_pattern_and_sentinels(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim.middle|>")
    docs_df = table(
        spark, DOCS_SCHEMA, [(doc_id, "a b\nc d\n<P>\n") for doc_id in range(30)]
    )
    examples_df = restore_original_text(
        fill_in_middle(docs_df, 7, 100, 0, r"[^\n]*\n|[^\n]+", sentinels), sentinels
    )
    actual = collect_rows(
        examples_df, "n", "form", "prefix_chars % 4", "middle_chars % 4", "text"
    )
    assert set(actual) == {(3, "psm", 0, 0, "a b\nc d\n<P>\n")}
    with pytest.raises(PythonException, match="does not cover"):
        collect_rows(fill_in_middle(docs_df, token="[a-z]+"))


@pytest.mark.parametrize(
    "markers",
    [("<P>", "<P>", "<M>"), ("##", "<S>", "<M>"), ("", "a", "b"), ("<P>", "<S>", ">M")],
)
def test_rejects_sentinels_that_can_overlap(markers):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*markers)


def test_job_matches_reference_sql_with_single_udf_call_and_no_shuffle(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    digests_df = jobs.infilling_digests(spark, data_dir)
    assert_same_rows(
        collect_rows(digests_df),
        connect_duckdb(data_dir)
        .sql(plain_sql.build_statement("infilling_digests"))
        .fetchall(),
    )
    assert explain_plan(digests_df).count("cut_all(") == 1
    assert "Exchange" not in explain_plan(digests_df)
