"""Turn raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes a session, the previous stage's output, and the corpus directory. Every stage but the last is
a filter that preserves all input columns. The quality stage drops null and empty texts; later stages handle
them as documented by their operators. Both deduplication stages count rows with the same id as one document
and keep rows with a null id. No stage truncates text, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from leadloom.llm import exact_dedup, jaccard, jobs, packing, quality
from leadloom.session import LoopState, apply_defaults, build_session, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus's labelled documents."""
    return quality.drop_low_quality(docs, jobs.quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical ignoring ASCII case, keeping the largest id."""
    apply_defaults(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at a shingle Jaccard threshold of 0.8, keeping the smallest id in each cluster."""
    apply_defaults(spark)
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to match the target mix of sources, languages and learned topics."""
    apply_defaults(spark)
    return jobs.filter_to_training_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per training sequence."""
    apply_defaults(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory.

    Once a stage's output is written, its temporary tables and the previous stage's output are deleted.
    """
    df = jobs.read_table(spark, sf_dir, "documents")
    state = LoopState()
    for _, stage in STAGES:
        with scratch_scope():
            df = state.save(stage(spark, df, sf_dir))
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed sequences")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(args.master), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
