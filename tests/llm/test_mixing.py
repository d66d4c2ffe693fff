import random
from collections import Counter

import numpy as np
import pytest

from leadloom.llm import jobs
from leadloom.llm.mixing import (
    Margin,
    topic_from_keywords,
    draw,
    rake_sampling_rates,
    explode_copies,
    word_count,
)
from tests.helpers import explain_plan, collect_rows
from tests.llm.helpers import DOCS_SCHEMA, table

SIZED_DOCS_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, topic STRING, n_tokens BIGINT"
)
TARGETS = {
    "source": {"a": 0.3, "b": 0.3, None: 0.4},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": {"x": 0.2, "y": 0.8},
}
MARGINS = [Margin(column, shares) for column, shares in TARGETS.items()]


def test_rates_match_reference_raking_and_sample_meets_target_margins(spark):
    rng = random.Random(1)
    rows = []
    for doc_id in range(30_000):
        source = rng.choices(["a", "b", None], [6, 3, 1])[0]
        lang = "en" if rng.random() < (0.9 if source == "a" else 0.4) else "de"
        rows.append((doc_id, source, lang, rng.choice("xy"), rng.randint(1, 200)))
    axes = [list(shares) for shares in TARGETS.values()]
    token_counts = np.zeros([len(axis) for axis in axes])
    for _, *cell, count in rows:
        token_counts[*map(list.index, axes, cell)] += count
    fitted = token_counts.copy()
    for axis, shares in list(enumerate(TARGETS.values())) * 200:
        marginal_totals = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            np.reshape(list(shares.values()), marginal_totals.shape)
            * token_counts.sum()
            / marginal_totals
        )

    docs_df = table(spark, SIZED_DOCS_SCHEMA, rows)
    rates_df = rake_sampling_rates(
        docs_df, MARGINS, budget=1, max_epochs=100, tolerance=1e-7
    )
    for row in rates_df.collect():
        assert row.rate == pytest.approx(
            (fitted / token_counts)[*map(list.index, axes, row.cell)], rel=1e-6
        )
        assert row.miss < 1e-6
    sample_df = explode_copies(draw(docs_df, MARGINS, rates_df))
    sampled_rows = sample_df.select(*TARGETS, "n_tokens").toArrow().to_pylist()
    for column, shares in TARGETS.items():
        actual_shares = Counter()
        for row in sampled_rows:
            actual_shares[row[column]] += row["n_tokens"] / token_counts.sum()
        assert actual_shares == pytest.approx(shares, abs=0.01)
    assert collect_rows(sample_df, "doc_id") == collect_rows(
        explode_copies(draw(docs_df.repartition(3), MARGINS, rates_df)), "doc_id"
    )


def test_reports_infeasible_target_and_samples_edge_case_rows_at_cell_rate(spark):
    rows = [
        (1, "big", 900),
        (2, "small", 100),
        (2, "small", None),
        (None, "small", -5),
        (3, "none", 0),
        (4, "off", 1000),
    ]
    docs_df = table(spark, "doc_id BIGINT, source STRING, n_tokens BIGINT", rows)
    margins = [Margin("source", {"off": 0, "absent": 0.5}, exponent=0)]
    rates_df = rake_sampling_rates(docs_df, margins, budget=0.45)
    assert collect_rows(rates_df, "cell.value_0", "rate", "round(miss, 2)") == [
        ("big", 0.5, 0.0),
        ("none", 0.45, 0.0),
        ("off", 0.0, 0.0),
        ("small", 1.0, 0.78),
    ]
    assert (
        collect_rows(
            draw(docs_df, margins, rates_df).where("source = 'small'"), "copies"
        )
        == [(1,)] * 3
    )


def test_empty_input_returns_empty_sample(spark):
    docs_df = table(spark, SIZED_DOCS_SCHEMA, [])
    assert (
        collect_rows(
            explode_copies(
                draw(docs_df, MARGINS, rake_sampling_rates(docs_df, MARGINS))
            )
        )
        == []
    )


def test_word_count_and_topic_use_full_text(spark):
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        [
            (1, None),
            (2, " a\tb\n"),
            (3, "word " * 100_000 + "Copyright"),
            (4, "x = 1 @"),
        ],
    )
    annotated_df = docs_df.select("doc_id", word_count(), topic_from_keywords())
    assert collect_rows(annotated_df) == [
        (1, 0, "general"),
        (2, 2, "general"),
        (3, 100_001, "legal"),
        (4, 4, "technical"),
    ]


def test_job_uses_no_python_udfs_and_returns_unique_documents(spark, data_root):
    mix_df = jobs.training_mix(spark, str(data_root / "sf0.01"))
    ids = collect_rows(mix_df, "doc_id")
    assert 450 < len(set(ids)) == len(ids) < 750
    assert not any(
        operator in explain_plan(mix_df)
        for operator in ("Python", "Arrow", "Pandas", "RDD")
    )
    topic_counts = Counter(topic for (topic,) in collect_rows(mix_df, "topic"))
    assert len(topic_counts) >= 8 and max(topic_counts.values()) < len(ids) / 2
