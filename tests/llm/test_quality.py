import random

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm import jobs
from leadloom.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    term_frequencies,
    knn_vote,
)
from tests.helpers import explain_plan, collect_rows
from tests.llm.helpers import DOCS_SCHEMA, generate_text, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def corpus(num_docs: int) -> list[tuple[int, str]]:
    """Generate synthetic documents, corrupting every third one to make it low quality."""
    rng = random.Random(num_docs)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: f"{text.split()[0]} " * 60,
    ]
    texts = (generate_text(rng, rng.randint(30, 90)) for _ in range(num_docs))
    return [
        (index, text if index % 3 else rng.choice(corruptions)(text))
        for index, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = corpus(150)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in docs] + [
        (1, 1),
        (2, None),
        (None, 0),
        (900, 0),
        (901, 1),
    ]
    return fit_quality_model(
        table(spark, DOCS_SCHEMA, docs + docs[:5] + [(900, None)]),
        table(spark, LABELS_SCHEMA, labels),
    )


def test_scores_match_brute_force_knn_without_shuffle(spark, model):
    docs = corpus(300)
    expected = []
    for _, text in docs:
        latent = term_frequencies(pa.array([text]))[0] @ model.projection
        similarities = model.vectors @ latent / np.linalg.norm(latent)
        neighbour_mask = similarities >= np.sort(similarities)[-15] - 1e-9
        expected.append(
            np.average(
                model.labels[neighbour_mask], weights=similarities[neighbour_mask]
            )
        )
    scores_df = score_quality(table(spark, DOCS_SCHEMA, docs), model)
    assert [
        score for _, score in collect_rows(scores_df, "doc_id", "score")
    ] == pytest.approx(expected, abs=1e-8)
    assert collect_rows(scores_df, "doc_id", "predicted") == [
        (doc_id, int(doc_id % 3 > 0)) for doc_id, _ in docs
    ]
    assert "Exchange" not in explain_plan(scores_df)


def test_knn_vote_weights_by_similarity_and_includes_ties():
    similarities = np.array([[0.9, 0.3, 0.3, 0.1], [-0.5, 0.0, -0.1, -0.2]])
    assert knn_vote(
        similarities, np.array([1.0, 0.0, 0.0, 1.0]), neighbours=2
    ).tolist() == [0.6, 0.5]


def test_filter_scores_full_text_and_drops_blank_documents(spark, model):
    good_text = generate_text(random.Random(5), 80)
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        [
            (1, None),
            (2, " \n"),
            (3, good_text),
            (3, good_text),
            (None, good_text),
            (4, good_text + " buy" * 300_000),
        ],
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_rows(filtered_df, "doc_id") == [(None,), (3,), (3,)]
    assert collect_rows(score_quality(table(spark, DOCS_SCHEMA, []), model)) == []


def test_training_sample_is_capped_and_scores_are_neutral_without_labels(spark):
    docs_df = table(spark, DOCS_SCHEMA, corpus(40))
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(1, 400, 3)]
    )
    assert len(fit_quality_model(docs_df, labels_df, max_labelled=7).vectors) == 7
    assert set(
        collect_rows(
            score_quality(docs_df, fit_quality_model(docs_df, labels_df.limit(0))),
            "score",
        )
    ) == {(0.5,)}


def test_held_out_recall_is_high_for_both_classes(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = jobs.quality_scores(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    recall_df = (
        predictions_df.filter("held_out")
        .selectExpr("quality", "int(predicted = quality) AS hit")
        .groupBy("quality")
        .avg("hit")
    )
    recalls = dict(collect_rows(recall_df))
    assert recalls[0] > 0.9
    assert recalls[1] > 0.99


def test_fit_collects_only_the_model_to_the_driver(spark, monkeypatch):
    docs_df = table(spark, DOCS_SCHEMA, corpus(600))
    labels_df = table(spark, LABELS_SCHEMA, [(n, int(n % 3 > 0)) for n in range(600)])
    collected = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df) -> pa.Table:
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    fitted_model = fit_quality_model(docs_df, labels_df)
    assert len(fitted_model.vectors) > 400
    assert (
        0
        < sum(arrow_table.nbytes for arrow_table in collected)
        < 1.1 * sum(array.nbytes for array in fitted_model)
    )
