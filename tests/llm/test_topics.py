import random
from collections import Counter

import pytest

from leadloom.llm.topics import learn_topics
from tests.helpers import collect_rows
from tests.llm.helpers import generate_text, table

TOPIC_DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, theme INT"


def generate_topic_corpus(rng: random.Random, num_docs: int) -> list[tuple]:
    """Generate documents in two language groups, each drawing 25% of its words from one of four imbalanced themes."""
    vocabulary = sorted(set(generate_text(rng, 20_000).replace(".", "").split()))
    rng.shuffle(vocabulary)
    common_words = vocabulary[:800]
    theme_words = [vocabulary[800 + 150 * theme :][:150] for theme in range(4)]
    rows = []
    for doc_id in range(num_docs):
        theme = rng.choices(range(4), [4, 3, 2, 1])[0]
        text = " ".join(
            rng.choices(common_words, k=90) + rng.choices(theme_words[theme], k=30)
        )
        rows.append((doc_id, text, rng.choice(["en", None]), theme))
    return rows


def test_recovers_ground_truth_topics_from_full_text_regardless_of_partitioning(spark):
    rows = generate_topic_corpus(random.Random(1), 3000)
    _, text, lang, theme = rows[0]
    variant_rows = [
        rows[0],
        (None, text.upper(), lang, theme),
        (-1, "filler " * 200_000 + text, lang, theme),
    ]
    unassignable_rows = [
        (-2, None, "en", None),
        (-3, "", None, None),
        (-4, text, "alone", None),
    ]
    docs_df = table(
        spark, TOPIC_DOCS_SCHEMA, rows + variant_rows + unassignable_rows
    ).selectExpr("*", "1 AS terms", "1 AS row_no", "1 AS `a.b`")

    topics_df = learn_topics(docs_df)
    assert topics_df.columns == [
        name for name in docs_df.columns if name not in ("text", "topic")
    ] + ["topic"]
    assignments = collect_rows(topics_df, "doc_id", "lang", "topic", "theme")
    assert len(assignments) == len(rows + variant_rows + unassignable_rows)
    assert [doc_id for doc_id, _, topic, _ in assignments if topic == 0] == [-4, -3, -2]
    assert (
        len({topic for doc_id, _, topic, _ in assignments if doc_id in (0, None, -1)})
        == 1
    )

    contingency = Counter(row[1:] for row in assignments if row[2])
    majority_cells = {
        cell[:2]: cell for cell in sorted(contingency, key=contingency.get)
    }
    assert (
        sum(contingency[cell] for cell in majority_cells.values())
        > 0.97 * contingency.total()
    )
    assert len({(lang, theme) for lang, _, theme in majority_cells.values()}) == 8
    topic_sizes = Counter(
        topic for _, lang, topic, _ in assignments if lang == "en" and topic
    )
    assert [topic_sizes[topic] for topic in range(1, len(topic_sizes) + 1)] == sorted(
        topic_sizes.values(), reverse=True
    )

    assert (
        collect_rows(
            learn_topics(docs_df.repartition(5)), "doc_id", "lang", "topic", "theme"
        )
        == assignments
    )


def test_single_topic_is_assigned_to_all_in_vocabulary_documents(spark):
    docs_df = table(
        spark, TOPIC_DOCS_SCHEMA, generate_topic_corpus(random.Random(2), 40)
    )
    assert (
        collect_rows(learn_topics(docs_df, topics=1, steps=2), "topic") == [(1,)] * 40
    )


def test_accepts_empty_input_and_rejects_zero_topics(spark):
    assert learn_topics(table(spark, TOPIC_DOCS_SCHEMA, []), steps=2).isEmpty()
    with pytest.raises(ValueError):
        learn_topics(table(spark, TOPIC_DOCS_SCHEMA, []), topics=0)
