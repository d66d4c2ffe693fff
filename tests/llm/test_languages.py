import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm import jobs, languages
from leadloom.llm.languages import (
    build_codewords,
    decode,
    fit_language_model,
    identify_languages,
    ngram_features,
)
from tests.helpers import explain_plan, collect_rows
from tests.llm.helpers import DOCS_SCHEMA, table

LABELLED_SCHEMA = "text STRING, lang STRING"

# Synthetic training sentences.
SENTENCES = {
    "de": [
        "Der Hund läuft über die Straße und bellt.",
        "Wir haben heute keine Zeit für einen Spaziergang.",
    ],
    "en": [
        "The dog runs through the street and barks.",
        "We have no time for a walk with the children today.",
    ],
    "hi": ["कुत्ता सड़क पर दौड़ता है।", "आज हमारे पास टहलने का समय नहीं है।"],
    "ru": ["Собака бежит по улице и лает.", "Сегодня у нас нет времени на прогулку."],
    "zh": ["狗在街上跑。", "我们今天没有时间散步。"],
}
ROWS = [(text, lang) for lang, texts in SENTENCES.items() for text in texts]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, LABELLED_SCHEMA, ROWS))


@pytest.mark.parametrize("count, wrong_bits", [(4, 1), (7, 15), (8, 11), (200, 8)])
def test_decoding_corrects_bit_errors(count, wrong_bits):
    codewords = build_codewords(count)
    flip_mask = np.random.default_rng(1).permuted(
        np.tile(np.arange(codewords.shape[1]) < wrong_bits, (count, 1)), axis=1
    )
    distances = decode(
        np.where(flip_mask, -codewords, codewords), codewords, np.ones(codewords.shape)
    )
    assert distances.argmin(axis=1).tolist() == list(range(count))
    assert np.all(np.ptp(codewords, axis=0) == 2)


def test_decoding_ignores_zero_weight_classifier():
    codewords = build_codewords(3)
    margins = np.array([[-9.0, 1.0, 1.0]])
    assert decode(margins, codewords, np.ones((3, 3))).argmin() != 0
    assert decode(margins, codewords, np.array([[0, 1, 1]] * 3)).argmin() == 0


def test_features_are_independent_of_adjacent_rows_window_size_and_separators(
    monkeypatch,
):
    def get_last_row_features(*texts: str | None) -> list:
        rows, buckets, values = ngram_features(pa.array(texts, pa.string()))
        return list(
            zip(buckets[rows == len(texts) - 1], values[rows == len(texts) - 1])
        )

    baseline = get_last_row_features("straße über")
    assert len(baseline) == 9 + 12 + 11 + 10
    monkeypatch.setattr(languages, "_WINDOW", 5)
    assert get_last_row_features("other", None, "", "1. Straße,\n  ÜBER!") == baseline


def test_classifies_unseen_mixed_language_and_non_alphabetic_texts(spark, model):
    long_text = (
        "Der Hund bellt. " + "the children walk through the street today " * 30_000
    )
    texts = [
        "Wir haben einen Hund.",
        "the children have a dog",
        "समय नहीं है",
        "нет собаки на улице",
        "我们在街上",
    ]
    rows = [
        *enumerate([*texts, long_text]),
        (6, None),
        (7, ""),
        (8, "12 + 3 😀"),
        (None, texts[3]),
        (None, texts[3]),
    ]
    predictions = collect_rows(
        identify_languages(table(spark, DOCS_SCHEMA, rows), model),
        "doc_id",
        "lang_pred",
        "score > 0.5",
    )
    assert [row[1] for row in predictions] == [
        "ru",
        "ru",
        *SENTENCES,
        "en",
        "und",
        "und",
        "und",
    ]
    assert [row[2] for row in predictions] == [True] * 8 + [False] * 3

    mixed_df = table(
        spark,
        DOCS_SCHEMA,
        [(1, SENTENCES["en"][0] + SENTENCES["ru"][1]), (2, SENTENCES["en"][0])],
    )
    bilingual, monolingual = collect_rows(
        identify_languages(mixed_df, model),
        "doc_id",
        "is_ambiguous",
        "lang_pred",
        "runner_up",
    )
    assert bilingual[1] and set(bilingual[2:]) == {"en", "ru"} and not monolingual[1]


def test_model_is_unaffected_by_duplicates_unlabelled_rows_and_partitioning(
    spark, model
):
    rows = [*ROWS, *[ROWS[0]] * 50, ("no label", None), (None, "xx"), ("42", "yy")]
    refitted_model = fit_language_model(
        table(spark, LABELLED_SCHEMA, rows[::-1]).repartition(5)
    )
    assert all(np.array_equal(*pair) for pair in zip(refitted_model, model))


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("one", "en")], ("en", 1))]
)
def test_model_supports_zero_or_one_language(spark, rows, expected):
    trivial_model = fit_language_model(table(spark, LABELLED_SCHEMA, rows))
    assert collect_rows(
        identify_languages(table(spark, DOCS_SCHEMA, [(1, "text")]), trivial_model)
    ) == [(1, *expected, None, False)]
    assert (
        collect_rows(identify_languages(table(spark, DOCS_SCHEMA, []), trivial_model))
        == []
    )


def test_job_is_accurate_on_held_out_documents_and_avoids_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = jobs.read_table(spark, data_dir, "documents")
    predictions_df = jobs.predicted_languages(spark, data_dir)
    assert "Exchange" not in explain_plan(predictions_df)
    eval_pdf = predictions_df.join(docs_df, "doc_id").drop("text").toPandas()
    held_out_pdf = eval_pdf[eval_pdf.held_out]
    assert len(eval_pdf) == docs_df.count() and 0.2 < eval_pdf.held_out.mean() < 0.3
    assert eval_pdf.score.between(0, 1).all()
    assert (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.98
