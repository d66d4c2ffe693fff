"""Jobs that run the operators with production parameters on the Parquet tables in a corpus directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as ``<name>.parquet``.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.sql import literal_rows
from leadloom.llm import (
    collocations,
    embedding_dedup,
    exact_dedup,
    extraction,
    infilling,
    jaccard,
    languages,
    mixing,
    packing,
    quality,
    topics,
    url_filter,
)
from leadloom.llm.rows import deduplicate_by_id, exclude_few_ids
from leadloom.session import apply_defaults, pickle_by_value

# Hold out one third of the documents to evaluate the quality model.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
# Hold out one quarter of the documents to evaluate the language identification model.
HELD_OUT_LANGUAGE = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"

# The training mix uses 60% of the corpus tokens, is half English, and upweights small sources, languages and topics.
# Topics are numbered by size rank within each language, so the topic and language margins do not conflict.
MIX_MARGINS = (
    mixing.Margin("topic", exponent=0.9),
    mixing.Margin("lang", {"en": 0.5}, exponent=0.7),
    mixing.Margin("source", exponent=0.5),
)
MIX_BUDGET = 0.6
_MIX_COLUMNS = ("doc_id", "source", "lang", "text")

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract_main_text(
        pages, extraction.count_features(extraction.label_by_markup(pages))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL by rule, falling back to trust and distrust propagation over links and duplicate titles."""
    pages = read_table(spark, data_dir, "pages")
    rules = literal_rows(
        dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES
    )
    links = url_filter.extract_page_links(pages).union(
        url_filter.infer_duplicate_title_links(pages)
    )
    return url_filter.filter_urls(pages, links, spark.sql(f"SELECT inline({rules})"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    scores = quality.score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scores.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its canonical copy and the SHA-256 of its ASCII-lowercased text."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256((text.as_py() or b"").lower()).hexdigest()
                for text in texts
            ],
            pa.string(),
        )

    docs = deduplicate_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    text_hash = F.arrow_udf(pickle_by_value(hash_texts), "STRING")(
        F.col("text").cast("BINARY")
    )
    return exact_dedup.find_exact_duplicates(docs).join(
        docs.select("doc_id", text_hash.alias("text_sha256")), "doc_id"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard.find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def sample_training_mix(docs: DataFrame) -> DataFrame:
    """Return ``docs`` without the text, adding each row's topic, word count, sampling rate and number of copies."""
    with_topics = topics.learn_topics(docs.withColumn("n_tokens", mixing.word_count()))
    return mixing.draw(
        with_topics,
        MIX_MARGINS,
        mixing.rake_sampling_rates(with_topics, MIX_MARGINS, MIX_BUDGET),
    )


def filter_to_training_mix(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` sampled into the training mix, unchanged. No row is sampled more than once."""
    row_hash = F.xxhash64(*_MIX_COLUMNS).alias("row_hash")
    excluded = sample_training_mix(docs.select(*_MIX_COLUMNS, row_hash)).filter(
        "copies = 0"
    )
    hashed = docs.select(F.struct("*").alias("document"), row_hash)
    return exclude_few_ids(
        hashed, excluded.select("row_hash").distinct(), "row_hash"
    ).select("document.*")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of the documents that follows the target source, language and topic proportions.

    ``miss`` is the largest relative deviation from any of a document's three targets.
    """
    return mixing.explode_copies(
        sample_training_mix(
            read_table(spark, data_dir, "documents").select(*_MIX_COLUMNS)
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector with its matches and near-duplicate cluster (same label, cosine similarity >= 0.93)."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = languages.identify_languages(
        docs, languages.fit_language_model(docs.filter(f"NOT {HELD_OUT_LANGUAGE}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT_LANGUAGE} AS held_out", "* EXCEPT (doc_id)"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations per language among phrases of two to five words with at least 100 occurrences."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform to half of the documents, and hash each output and its restored text."""
    examples = infilling.restore_original_text(
        infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    )
    return examples.selectExpr(
        "* EXCEPT (output, text)",
        "sha2(output, 256) AS output_sha256",
        "sha2(text, 256) AS restored_sha256",
    )
