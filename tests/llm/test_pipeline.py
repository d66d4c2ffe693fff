import random

import corpus_pipeline
from leadloom.llm import jobs
from leadloom.session import checkpoint_to_parquet, get_shared_dir
from leadloom.sinks.folders import Location
from tests.helpers import collect_rows
from tests.llm.helpers import table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled_df = jobs.read_table(spark, data_dir, "documents").join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    high_quality_df = labelled_df.filter("quality = 1 AND lang = 'en'")
    sentences = [
        sentence
        for (text,) in collect_rows(high_quality_df, "text")
        for sentence in text.split(". ")
    ]
    rng = random.Random(1)
    clean_texts = [". ".join(rng.sample(sentences, 40)) for _ in range(60)] + [
        ". ".join(rng.sample(sentences, 2000))
    ]
    # Synthetic cases: spam, null and empty texts, an exact duplicate of the first text and a near-duplicate of the second.
    injected_texts = {
        100: "Spam " * 300,
        101: None,
        102: "",
        103: clean_texts[0].replace("the", "The", 1),
        104: clean_texts[1] + " Also.",
    }
    rows = [
        (doc_id, text, rng.choice(["en", None]), rng.choice(["a", "a", None]), None)
        for doc_id, text in enumerate(clean_texts)
    ]
    rows += [
        (doc_id, text, "en", "a", 0) for doc_id, text in injected_texts.items()
    ] + [rows[5], (None, clean_texts[6], None, None, None)]

    docs_df, ids_by_stage = table(spark, DOCUMENTS_SCHEMA, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, checkpoint_to_parquet(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_df.dtypes
        assert set(collect_rows(docs_df)) <= set(collect_rows(input_df))
        ids_by_stage.append([doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")])
    assert ids_by_stage[0] == [None, *range(6), *range(5, 61), 103, 104]
    assert ids_by_stage[1] == [None, *range(1, 61), 103, 104]
    assert ids_by_stage[2] == [None, *range(1, 61), 103]
    assert 15 < len(set(ids_by_stage[3])) == len(ids_by_stage[3]) < len(ids_by_stage[2])
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert {doc_id for (doc_id,) in collect_rows(packed_df, "explode(doc_ids)")} == set(
        ids_by_stage[3]
    )


def test_each_stage_handles_empty_input(spark, data_root):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, table(spark, DOCUMENTS_SCHEMA, []), str(data_root / "sf0.001")
        ).isEmpty()


def test_run_packs_no_duplicates_and_cleans_up_intermediate_checkpoints(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    shared_dir = Location(spark, get_shared_dir(spark))
    initial_entries = set(shared_dir.names())
    packed_ids_df = (
        corpus_pipeline.run(spark, data_dir)
        .selectExpr("explode(doc_ids) AS doc_id")
        .distinct()
    )
    texts = collect_rows(
        packed_ids_df.join(jobs.read_table(spark, data_dir, "documents"), "doc_id"),
        "lower(text)",
    )
    assert 50 < len(texts) == len(set(texts))
    assert len(set(shared_dir.names()) - initial_entries) == 1
