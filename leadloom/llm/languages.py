"""Language identification with error-correcting output codes.

Each language is assigned a binary codeword with a large Hamming distance to all others. One logistic classifier per bit
is trained on hashed character n-grams. Decoding sums the classifiers' losses against each codeword's bits, weighted
by each classifier's accuracy on that language, and picks the nearest codeword. This tolerates a few misclassified
bits. See Dietterich and Bakiri, "Solving multiclass learning problems via error-correcting output codes"
(1995), and Escalera, Pujol and Radeva, "Loss-weighted decoding for error-correcting output coding" (2008).

All classifiers are trained on each shard of the labelled sample, and Spark averages the weights. Inference needs no
shuffle.
"""

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.sql import literal_rows, aliased_columns
from leadloom.llm.batches import split_batches_by_bytes, run_starts
from leadloom.session import LoopState, pickle_by_value

UNDETERMINED = "und"

# A model stores one weight per code bit for each of 2^16 n-gram hash buckets, so it never exceeds 17 MB.
BUCKET_BITS = 16
MAX_CODE_BITS = 63
MAX_LANGUAGES = 1000

_MAX_NGRAM_LENGTH = 4
# Train on short segments so that the model can classify a text from only a few words.
_SEGMENT_CHARS = 64
_STEPS, _PIECES_PER_STEP = 256, 256
# Quantize weights to multiples of this unit before averaging, because integer sums are order-independent.
_WEIGHT_UNIT = 1e-4
_WINDOW = 1 << 18

_PREDICTION_SCHEMA = (
    "STRUCT<lang_pred: STRING, score: DOUBLE, runner_up: STRING, is_ambiguous: BOOLEAN>"
)


class LanguageModel(NamedTuple):
    """A trained model. ``code`` and ``trust`` have shape (languages, bits); ``weights`` has shape (buckets, bits)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


class SparseFeatures(NamedTuple):
    """A sparse text-by-bucket feature matrix in coordinate (COO) format, sorted by ``rows``."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def fit_language_model(docs: DataFrame, max_per_language: int = 1000) -> LanguageModel:
    """Train a language identification model on rows of ``text, lang``.

    About ``max_per_language`` distinct texts per language are sampled by hash and used in full. Duplicates count
    once, and rows with a null language or no letters are ignored. All languages are weighted equally. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    has_letter = r"text RLIKE r'\p{L}'"
    labelled = docs.selectExpr("lang", "make_valid_utf8(text) AS text").filter(
        f"lang IS NOT NULL AND {has_letter}"
    )
    lang_counts = (
        labelled.groupBy("lang")
        .agg(*aliased_columns(texts="approx_count_distinct(text)"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it can hardly name languages"
        )
    lang_counts.sort()
    languages = tuple(row.lang for row in lang_counts)
    code = build_codewords(len(lang_counts))
    if len(languages) < 2:
        return LanguageModel(
            languages, code, np.zeros((1 << BUCKET_BITS, 0), np.float32), code
        )

    sampling_rates = (
        {"lang": lang, "label": label, "share": max_per_language / count}
        for label, (lang, count) in enumerate(lang_counts)
    )
    with_rates = labelled.join(
        F.broadcast(
            docs.sparkSession.sql(f"SELECT inline({literal_rows(sampling_rates)})")
        ),
        "lang",
    )
    sample = (
        with_rates.filter("pmod(hash(text), 1000000000) < share * 1000000000")
        .select("label", "text")
        .distinct()
    )
    segment_expr = (
        f"explode(regexp_extract_all(text, '(?s).{{1,{_SEGMENT_CHARS}}}+', 0)) AS text"
    )
    with LoopState() as state:
        segments = state.save(
            sample.selectExpr("label", segment_expr).filter(has_letter)
        )
        weights = _train_averaged_weights(segments, code)
        return LanguageModel(
            languages, code, weights, _estimate_reliability(segments, code, weights)
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, runner_up, is_ambiguous`` for every row, based only on its full text.

    ``score`` is the nearest codeword's softmax probability. ``is_ambiguous`` flags scores below ``min_score``, which
    are typical of very short or mixed-language texts. Ties are broken by language name. The prediction is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages.

    Duplicate rows and rows with a null id are all scored, empty input gives empty output, and other columns are
    ignored. N-grams of long texts are counted one window at a time.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: pa.Array) -> pa.Array:
        languages, code, weights, trust = broadcast_model.value
        margins, has_letter = bit_margins(texts, weights)
        distances = decode(margins, code, trust)
        # Pad with two placeholder languages at infinite distance so that a top two always exists.
        distances = np.pad(distances, [(0, 0), (0, 2)], constant_values=np.inf)
        ranking = np.argsort(distances, axis=1, kind="stable")
        is_known = has_letter & bool(languages)
        scores = np.zeros(len(texts))
        scores[is_known] = 1 / np.exp(
            distances[is_known].min(axis=1, keepdims=True) - distances[is_known]
        ).sum(axis=1)
        names = pa.array([*languages, None, None], pa.string())
        predicted, runner_up = (
            names.take(pa.array(ranking[:, rank], mask=~is_known)) for rank in (0, 1)
        )
        columns = [
            predicted.fill_null(UNDETERMINED),
            scores.round(6),
            runner_up,
            is_known & (scores < min_score),
        ]
        return pc.make_struct(
            *columns, field_names=["lang_pred", "score", "runner_up", "is_ambiguous"]
        )

    prediction = F.arrow_udf(pickle_by_value(predict_batch), _PREDICTION_SCHEMA)(
        F.expr("make_valid_utf8(text)")
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of 1 and -1 values per language.

    Up to seven languages use the exhaustive code of all binary splits. For more, several random codes are generated
    and the one with the largest minimum Hamming distance is chosen.
    """
    if n_languages < 2:
        return np.zeros((n_languages, 0), np.float32)
    if 2 ** (n_languages - 1) - 1 <= MAX_CODE_BITS:
        return np.array(
            [(1, *split) for split in product((1, -1), repeat=n_languages - 1)][1:],
            np.float32,
        ).T
    balanced_splits = np.tile(
        np.arange(n_languages, dtype=np.float32)[:, None] % 2 * 2 - 1, MAX_CODE_BITS
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max())


def decode(margins: np.ndarray, code: np.ndarray, trust: np.ndarray) -> np.ndarray:
    """Return each text's distance to each codeword: the sum of per-bit logistic losses, weighted by ``trust``."""
    return (
        np.logaddexp(0, -margins) @ (trust * (code > 0)).T
        + np.logaddexp(0, margins) @ (trust * (code < 0)).T
    )


def bit_margins(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each classifier's margin for each text, and a mask of the texts that contain a letter."""
    margins = [np.empty((0, weights.shape[1]))]
    for batch in split_batches_by_bytes([pa.record_batch({"text": texts})], _WINDOW):
        margins.append(
            _compute_margins(ngram_features(batch["text"]), weights, len(batch))
        )
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    return np.concatenate(margins), has_letter.to_numpy(zero_copy_only=False)


def ngram_features(texts: pa.Array) -> SparseFeatures:
    """Hash each text's character 1- to 4-grams and return the square root of each bucket's relative frequency.

    The square root prevents a frequently repeated line from dominating the features.
    """
    symbols, rows = _extract_symbols(texts)
    rows = (
        rows.astype(np.min_scalar_type(max(len(texts), 1) << BUCKET_BITS))
        << BUCKET_BITS
    )
    cells, counts = rows[:0], np.zeros(0)
    for start in range(0, len(symbols), _WINDOW):
        window = slice(start, start + _WINDOW + _MAX_NGRAM_LENGTH - 1)
        new_cells, new_counts = np.unique(
            np.concatenate(list(_ngram_cells(symbols[window], rows[window]))),
            return_counts=True,
        )
        if start:
            new_cells, inverse = np.unique(
                np.concatenate([cells, new_cells]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        cells, counts = new_cells, new_counts
    rows = (cells >> BUCKET_BITS).astype(np.int64)
    frequencies = (counts / np.bincount(rows, counts)[rows]).astype(np.float32)
    return SparseFeatures(
        rows, (cells & ((1 << BUCKET_BITS) - 1)).astype(np.int64), np.sqrt(frequencies)
    )


def _extract_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all lowercased letters and marks, with 0 at word boundaries, and their row indices."""
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    is_word_char = np.zeros(code_points.max(initial=0) + 1, bool)
    is_word_char[code_points] = True
    distinct_chars = pa.array(
        [chr(code_point) for code_point in np.flatnonzero(is_word_char)], pa.string()
    )
    is_word_char[is_word_char] = pc.match_substring_regex(
        distinct_chars, r"[\pL\pM]"
    ).to_numpy(zero_copy_only=False)
    keep_mask = is_word_char[code_points]
    symbols = code_points * keep_mask
    keep_mask[1:] |= keep_mask[:-1] | (rows[1:] != rows[:-1])
    keep_mask[:1] = True
    return symbols[keep_mask], rows[keep_mask]


def _ngram_cells(symbols: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, yield the packed (row, bucket) keys of n-grams that start in the window and stay in one text."""
    hashes = np.zeros(min(len(symbols), _WINDOW), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        last_symbols = symbols[offset : offset + _WINDOW]
        hashes = (
            hashes[: len(last_symbols)] + last_symbols + np.uint32(1)
        ) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        cells = rows[: len(last_symbols)] | (
            hashes * np.uint32(0x85EBCA6B)
        ) >> np.uint32(32 - BUCKET_BITS)
        yield cells[rows[: len(last_symbols)] == rows[offset : offset + _WINDOW]]


def _compute_margins(
    features: SparseFeatures, weights: np.ndarray, texts: int
) -> np.ndarray:
    margins = np.zeros((texts, weights.shape[1]))
    row_starts = run_starts(features.rows)
    margins[features.rows[row_starts]] = np.add.reduceat(
        weights[features.buckets] * features.values[:, None], row_starts
    )
    return margins


def _train_averaged_weights(segments: DataFrame, code: np.ndarray) -> np.ndarray:
    """Train on each shard and average the weights. Shards hold about as many segments as one training run samples."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("label", "ascending"), ("text", "ascending")])
        quantized = np.rint(
            _train_classifiers(
                shard["text"].combine_chunks(), shard["label"].to_numpy(), code
            )
            / _WEIGHT_UNIT
        )
        return pa.table(
            {
                "cell": np.flatnonzero(quantized),
                "units": quantized[quantized != 0].astype(np.int64),
            }
        )

    n_shards = max(math.ceil(segments.count() / (_STEPS * _PIECES_PER_STEP)), 1)
    sharded = segments.selectExpr(
        "*", f"pmod(xxhash64(text), {n_shards}) AS shard"
    ).groupBy("shard")
    shard_weights = sharded.applyInArrow(
        pickle_by_value(train_shard), "cell BIGINT, units BIGINT"
    )
    sums = (
        shard_weights.groupBy("cell")
        .agg(*aliased_columns(units="sum(units)"))
        .toArrow()
    )
    weights = np.zeros((1 << BUCKET_BITS, code.shape[1]), np.float32)
    weights.flat[sums["cell"].to_numpy()] = (
        sums["units"].to_numpy() * _WEIGHT_UNIT / n_shards
    )
    return weights


def _train_classifiers(
    texts: pa.Array, labels: np.ndarray, code: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per bit, using AdaGrad on class-balanced mini-batches."""
    weights = np.zeros((1 << BUCKET_BITS, code.shape[1]), np.float32)
    squared_gradient_sum = np.full_like(weights, 0.01)
    sample_weights = 1 / np.bincount(labels)[labels]
    for batch_indices in np.random.default_rng(0).choice(
        len(labels), (_STEPS, _PIECES_PER_STEP), p=sample_weights / sample_weights.sum()
    ):
        features, bits = (
            ngram_features(texts.take(batch_indices)),
            code[labels[batch_indices]],
        )
        errors = bits * np.exp(
            -np.logaddexp(
                0, bits * _compute_margins(features, weights, len(batch_indices))
            )
        )
        buckets, inverse = np.unique(features.buckets, return_inverse=True)
        gradient = np.column_stack(
            [
                np.bincount(inverse, error[features.rows] * features.values)
                for error in errors.T
            ]
        )
        squared_gradient_sum[buckets] += gradient**2
        weights[buckets] += gradient / np.sqrt(squared_gradient_sum[buckets])
    return weights


def _estimate_reliability(
    segments: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each classifier's accuracy on each language's segments, normalized so that each language's row sums to 1."""
    broadcast_weights = segments.sparkSession.sparkContext.broadcast(weights)

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(code.shape, np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            np.add.at(
                hits,
                labels,
                bit_margins(batch["text"], broadcast_weights.value)[0] * code[labels]
                > 0,
            )
        yield pa.record_batch({"cell": np.flatnonzero(hits), "hits": hits[hits > 0]})

    sums = (
        segments.mapInArrow(pickle_by_value(count_correct), "cell BIGINT, hits BIGINT")
        .groupBy("cell")
        .sum("hits")
        .toArrow()
    )
    hits = np.ones(code.shape)
    hits.flat[sums[0].to_numpy()] += sums[1].to_numpy()
    return hits / hits.sum(axis=1, keepdims=True)
