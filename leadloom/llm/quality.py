"""Score document quality from the labels of the k nearest neighbours in a latent semantic space.

A text's terms are its words, word shapes and word repetition patterns, which distinguish prose from all-caps
text, keyword lists and repetitive text in any language. Terms are hashed, weighted by TF-IDF and projected onto
the top singular vectors of the labelled sample. The sample's vectors are broadcast, and documents are compared
with all of them one block at a time. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.sql import aliased_columns
from leadloom.llm.batches import (
    to_list_array,
    flat,
    hash_strings,
    split_batches_by_bytes,
    release_memory,
    splitmix64,
    string_buffers,
    split_words,
)
from leadloom.session import pickle_by_value

# Hash bucket counts for words, word shapes and shape bigrams. Each of the 16 repetition patterns has its own bucket.
_WORD_TERMS = 496
_SHAPE_TERMS = 256
_PAIR_TERMS = 256
_RECURRENCE_TERMS = 16
_TERM_GROUPS = (_WORD_TERMS, _SHAPE_TERMS, _PAIR_TERMS, _RECURRENCE_TERMS)
NUM_TERMS = sum(_TERM_GROUPS)

_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """A ``projection`` from term frequencies to the latent space, and the sample's unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, dimensions: int = 48, max_labelled: int = 8192
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``), where 1 is good and 0 is bad.

    At most ``max_labelled`` documents are sampled by a hash of their ids, which bounds the memory for fitting
    (4 KB per document) and the broadcast size. Fitting runs in a single task, and only the model is collected. Null
    labels and texts without words are ignored. Multiple labels for one document, or for duplicate texts, are averaged
    into one training example.
    """
    mean_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="avg(quality)"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    labelled_texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = labelled_texts.groupBy("doc_id", "label").agg(
        *aliased_columns(text="max(text)")
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            terms = to_list_array(
                term_frequencies(batch["text"]).ravel(),
                np.arange(len(batch)) * NUM_TERMS,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "label": batch["label"],
                    "terms": terms,
                }
            )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _fit_latent_model(*_collect_training_sample(list(batches)), dimensions)
        release_memory()
        yield pa.record_batch(
            {
                name: to_list_array(values.ravel(), np.zeros(1))
                for name, values in model._asdict().items()
            }
        )

    features = sample.mapInArrow(
        pickle_by_value(extract_features),
        "doc_id BIGINT, label DOUBLE, terms ARRAY<FLOAT>",
    )
    model_schema = ", ".join(f"{name} ARRAY<DOUBLE>" for name in QualityModel._fields)
    model_table = (
        features.repartition(1)
        .mapInArrow(pickle_by_value(fit_partition), model_schema)
        .toArrow()
    )
    if not len(model_table):
        return _fit_latent_model(*_collect_training_sample([]), dimensions)
    projection, vectors, model_labels = map(flat, model_table.columns)
    num_components = len(projection) // NUM_TERMS
    return QualityModel(
        projection.reshape(-1, num_components),
        vectors.reshape(-1, num_components),
        model_labels,
    )


def _collect_training_sample(
    batches: list[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's term frequencies and labels, sorted so that the order is independent of partitioning."""
    if not batches:
        return np.empty((0, NUM_TERMS), np.float32), np.empty(0)
    table = pa.Table.from_batches(batches).sort_by("doc_id")
    return flat(table["terms"]).reshape(-1, NUM_TERMS), table["label"].to_numpy()


def _fit_latent_model(
    terms: np.ndarray, labels: np.ndarray, dimensions: int
) -> QualityModel:
    group_ids = pd.factorize(np.array([row.tobytes() for row in terms], object))[0]
    first_indices = np.unique(group_ids, return_index=True)[1]
    labels = np.bincount(group_ids, labels) / np.bincount(group_ids)
    has_words = terms.any(axis=1)[first_indices]
    terms, labels = terms[first_indices[has_words]], labels[has_words]

    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    tfidf = _l2_normalize(terms * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = idf[:, None] * eigenvectors[:, -dimensions:]
    return QualityModel(projection, _l2_normalize(terms @ projection), labels)


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row, including duplicates and rows with a null id.

    The score is the mean label of the ``neighbours`` most similar labelled texts, including ties, weighted
    by cosine similarity. It depends only on the text. A text without words scores 0, and one that is not
    similar to any labelled text scores 0.5. ``predicted`` is 1 for scores of at least 0.5. Texts are never
    truncated. Empty input returns no rows, and other columns are ignored.
    """
    scored = docs.select(
        "doc_id", _score_column(docs.sparkSession, model, neighbours).alias("score")
    )
    return scored.selectExpr("*", "CAST(score >= 0.5 AS INT) AS predicted")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Keep the rows of ``docs`` for which ``score_quality`` predicts 1."""
    return docs.where(_score_column(docs.sparkSession, model, neighbours) >= 0.5)


def _score_column(spark: SparkSession, model: QualityModel, neighbours: int) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def score(texts: pa.Array) -> pa.Array:
        projection, vectors, labels = broadcast_model.value
        scores = [np.empty(0)]
        for batch in split_batches_by_bytes([pa.record_batch({"text": texts})]):
            terms = term_frequencies(batch["text"])
            for block in np.split(terms, range(_BLOCK_ROWS, len(terms), _BLOCK_ROWS)):
                scores.append(
                    knn_vote(
                        _l2_normalize(block @ projection) @ vectors.T,
                        labels,
                        neighbours,
                    )
                    * block.any(axis=1)
                )
        return pa.array(np.concatenate(scores))

    return F.arrow_udf(pickle_by_value(score), "DOUBLE")("text")


def knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return each row's weighted mean label, rounded to remove floating-point noise that depends on block shape."""
    scores = np.full(len(similarities), 0.5)
    if len(labels):
        kth = max(len(labels) - neighbours, 0)
        thresholds = np.partition(similarities, kth, axis=1)[:, [kth]]
        rows, columns = np.divmod(
            np.flatnonzero(
                similarities >= np.maximum(thresholds - _TIE_TOLERANCE, _TIE_TOLERANCE)
            ),
            len(labels),
        )
        weights = similarities[rows, columns]
        weight_sums = np.bincount(rows, weights, len(similarities))
        np.divide(
            np.bincount(rows, weights * labels[columns], len(similarities)),
            weight_sums,
            out=scores,
            where=weight_sums > 0,
        )
    return scores.round(9)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's relative frequency, one row per text. Each term group has unit L2 norm."""
    words = split_words(texts)
    has_previous = np.diff(words.rows, prepend=-1) == 0

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * has_previous

    def bucketize(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        return (hashes % np.uint64(num_buckets)).astype(np.int32)[words.codes]

    shape_ids = bucketize(splitmix64(_word_shapes(words.vocabulary)), _SHAPE_TERMS)
    is_repeat = (
        pd.Series(words.rows * len(words.vocabulary) + words.codes)
        .duplicated()
        .to_numpy()
    )
    is_adjacent_repeat = (words.codes == np.roll(words.codes, 1)) & has_previous
    repetition_ids = (
        is_repeat
        + 2 * lag(is_repeat)
        + 4 * lag(lag(is_repeat))
        + 8 * is_adjacent_repeat
    )
    hashed_terms = (
        bucketize(hash_strings(words.vocabulary), _WORD_TERMS),
        shape_ids,
        (shape_ids + 37 * lag(shape_ids)) % _PAIR_TERMS,
    )
    counts = [
        np.bincount(
            words.rows * num_buckets + term_ids, minlength=len(texts) * num_buckets
        ).reshape(-1, num_buckets)
        for term_ids, num_buckets in zip([*hashed_terms, repetition_ids], _TERM_GROUPS)
    ]
    word_counts = np.maximum(counts[-1].sum(axis=1, keepdims=True), 1)
    return np.sqrt(np.hstack(counts, dtype=np.float32) / word_counts.astype(np.float32))


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's length bucket and the character classes of its first byte and last two bytes as an integer.

    Lowercase letters, uppercase letters and digits each form one class. Non-ASCII bytes count as lowercase letters.
    """
    class_by_byte = np.arange(256)
    class_by_byte[ord("a") : ord("z") + 1] = class_by_byte[128:] = ord("a")
    class_by_byte[ord("A") : ord("Z") + 1] = ord("A")
    class_by_byte[ord("0") : ord("9") + 1] = ord("0")
    data, offsets = string_buffers(vocabulary)
    data = np.pad(data, (0, 1))
    start = offsets[:-1]
    end = offsets[1:]
    suffix_classes = (
        class_by_byte[data[np.maximum(end - 2, start)]] << 8
        | class_by_byte[data[np.maximum(end - 1, start)]]
    )
    return (
        np.digitize(end - start, [3, 5, 9, 20]) << 24
        | class_by_byte[data[start]] << 16
        | suffix_classes
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
