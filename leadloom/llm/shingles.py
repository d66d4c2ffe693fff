"""Compute word shingles and find the ones each document shares with other documents.

Shingles are identified by a 64-bit hash and shuffled once to compute their document frequency. Most
occur in a single document and cannot produce a match, so only shared shingles are shuffled back. These
are grouped into *bundles*: shingles that occur in exactly the same documents are equivalent in every
comparison, so one id and a weight represent them all. For example, a thousand shingles shared by two
near-duplicates collapse into one entry.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadloom.functions.sql import aliased_columns
from leadloom.llm.batches import (
    to_list_array,
    flat,
    hash_strings,
    split_batches_by_bytes,
    run_starts,
    splitmix64,
    split_words,
)
from leadloom.session import (
    checkpoint_to_parquet,
    pickle_by_value,
    get_shuffle_partitions,
)

# Maximum number of common (skewed) shingles to broadcast, at 16 bytes each.
MAX_COMMON_SHINGLES = 500_000

# Minimum document frequency within a batch for a shingle to be reported. Common shingles are far above it.
_MIN_REPORTED_DOC_FREQ = 4

_BUNDLES_SCHEMA = "doc_id BIGINT, bundles ARRAY<STRUCT<bundle: BIGINT, holders: BIGINT, weight: BIGINT, before: BIGINT>>"


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes, sorted within each text, and the number of hashes per text.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words has one shingle, and a text
    with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.bincount(words.rows, minlength=len(texts))

    # Zero-pad each text so that windows never span two texts and short texts still fill one window.
    padded = np.zeros(len(words.codes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + shingle_size * words.rows] = hash_strings(
        words.vocabulary
    )[words.codes]
    window_hashes = padded[:-shingle_size].copy()
    for offset in range(1, shingle_size):
        window_hashes ^= window_hashes >> np.uint64(29)
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[offset : offset - shingle_size]

    starts = np.cumsum(lengths + shingle_size) - lengths - shingle_size
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    sorted_hashes = (
        np.sort(window_hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    sets = [hashes[run_starts(hashes)] for hashes in sorted_hashes]
    return np.concatenate(sets).view(np.int64), np.array(
        [len(hashes) for hashes in sets], np.int64
    )


def shingle_profiles(
    docs: DataFrame,
    shingle_size: int,
    min_common_doc_freq: int,
    shingles_per_task: int = 2_000_000,
) -> tuple[DataFrame, DataFrame]:
    """Return shingle set summaries and bundle profiles for documents with unique, non-null ids.

    The first DataFrame has ``doc_id, n_shingles`` and a 128-bit ``digest`` of the shingle set for every
    document. The second has the ``bundles`` of each document that shares at least one shingle. Bundles
    follow one global order, rarest first. Each has its document frequency (``holders``), its ``weight``
    and the cumulative weight of the preceding bundles (``before``).

    To avoid skew, a shingle reported in at least ``min_common_doc_freq`` documents is partitioned by
    document instead of by hash, and forms its own bundle.
    """
    stats = checkpoint_to_parquet(_compute_shingle_stats(docs, shingle_size))
    set_summaries = stats.selectExpr("inline(arrays_zip(doc_id, n_shingles, digest))")
    total_shingles = (
        set_summaries.agg(*aliased_columns(total="coalesce(sum(n_shingles), 0)"))
        .first()
        .total
    )
    tasks = max(
        math.ceil(total_shingles / shingles_per_task),
        get_shuffle_partitions(docs.sparkSession),
    )

    batch_freqs = stats.selectExpr("inline(arrays_zip(shingle, holders))")
    frequent = (
        batch_freqs.groupBy("shingle")
        .agg(*aliased_columns(holders="sum(holders)"))
        .where(f"holders >= {min_common_doc_freq}")
    )
    most_frequent = (
        frequent.orderBy(["holders", "shingle"], ascending=False)
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
    )
    common_freqs = docs.sparkSession.sparkContext.broadcast(
        pd.Series(
            most_frequent["holders"].to_numpy(), most_frequent["shingle"].to_numpy()
        )
    )

    def partition_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles, counts = shingle_sets(batch["text"], shingle_size)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
            keys = shingles.astype(np.uint64)
            is_common = common_freqs.value.index.get_indexer(shingles) >= 0
            keys[is_common] = splitmix64(doc_ids[is_common])
            yield _pack_by_partition(keys, tasks, shingle=shingles, doc_id=doc_ids)

    def bundle_and_partition_by_doc(packed: pa.Table) -> pa.Table:
        doc_bundles = _bundle_shingles(
            flat(packed["shingle"]), flat(packed["doc_id"]), common_freqs.value
        )
        return pa.table(
            _pack_by_partition(splitmix64(doc_bundles["doc_id"]), tasks, **doc_bundles)
        )

    def merge_into_profiles(packed: pa.Table) -> pa.Table:
        return _build_profiles(
            _sum_bundle_weights(
                **{name: flat(packed[name]) for name in packed.column_names[1:]}
            )
        )

    packed_shingles = docs.select("doc_id", "text").mapInArrow(
        pickle_by_value(partition_by_shingle), _packed_schema("shingle", "doc_id")
    )
    packed_bundles = _delivered(
        packed_shingles,
        tasks,
        bundle_and_partition_by_doc,
        _packed_schema("doc_id", "holders", "bundle", "weight"),
    )
    return set_summaries, _delivered(
        packed_bundles, tasks, merge_into_profiles, _BUNDLES_SCHEMA
    )


def _compute_shingle_stats(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return one row per batch with each document's set size and digest, and the batch's frequent shingles."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles, counts = shingle_sets(batch["text"], shingle_size)
            bounds = pairwise([0, *np.cumsum(counts).tolist()])
            digests = [
                hashlib.blake2b(shingles[start:end], digest_size=16).digest()
                for start, end in bounds
            ]
            distinct, doc_freqs = np.unique(shingles, return_counts=True)
            is_frequent = doc_freqs >= _MIN_REPORTED_DOC_FREQ
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": counts,
                "digest": pa.array(digests),
                "shingle": distinct[is_frequent],
                "holders": doc_freqs[is_frequent],
            }
            yield pa.record_batch(
                {
                    name: to_list_array(values, np.zeros(1))
                    for name, values in columns.items()
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        pickle_by_value(summarize_batches),
        "doc_id ARRAY<BIGINT>, n_shingles ARRAY<BIGINT>, digest ARRAY<BINARY>, "
        "shingle ARRAY<BIGINT>, holders ARRAY<BIGINT>",
    )


def _pack_by_partition(
    keys: np.ndarray, tasks: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack values into one row of arrays per target partition. A row per shingle would double the shuffle size."""
    partition_ids = (keys % np.uint64(tasks)).astype(np.min_scalar_type(tasks))
    order = np.argsort(partition_ids, kind="stable")
    starts = run_starts(partition_ids[order])
    list_columns = {
        name: to_list_array(values[order], starts) for name, values in columns.items()
    }
    return pa.record_batch(
        {"task": partition_ids[order[starts]].astype(np.int32)} | list_columns
    )


def _packed_schema(*columns: str) -> str:
    return ", ".join(["task INT", *(f"{column} ARRAY<BIGINT>" for column in columns)])


def _delivered(
    packed: DataFrame, tasks: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return (
        packed.repartitionById(tasks, "task")
        .groupBy("task")
        .applyInArrow(pickle_by_value(func), schema)
    )


def _bundle_shingles(
    shingles: np.ndarray, doc_ids: np.ndarray, common_freqs: pd.Series
) -> dict[str, np.ndarray]:
    """Compute document frequencies and group shared shingles into bundles keyed by a hash of their document ids."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    starts = run_starts(shingles)
    local_freqs = np.diff(starts, append=len(shingles))
    broadcast_freqs = common_freqs.reindex(shingles[starts], fill_value=0).to_numpy()
    doc_freqs = np.where(broadcast_freqs > 0, broadcast_freqs, local_freqs)
    bundle_ids = np.where(
        broadcast_freqs > 0,
        shingles[starts],
        np.add.reduceat(splitmix64(doc_ids), starts).view(np.int64),
    )
    is_shared = doc_freqs > 1
    doc_ids = doc_ids[np.repeat(is_shared, local_freqs)]
    return _sum_bundle_weights(
        doc_id=doc_ids,
        holders=np.repeat(doc_freqs[is_shared], local_freqs[is_shared]),
        bundle=np.repeat(bundle_ids[is_shared], local_freqs[is_shared]),
        weight=np.ones(len(doc_ids), np.int64),
    )


def _sum_bundle_weights(**columns: np.ndarray) -> dict[str, np.ndarray]:
    """Sum weights per document and bundle, sorted by document and then by the global bundle order."""
    keys = ["doc_id", "holders", "bundle"]
    sums = (
        pa.table(columns)
        .group_by(keys, use_threads=False)
        .aggregate([("weight", "sum")])
    )
    sorted_sums = sums.sort_by([(key, "ascending") for key in keys])
    return {key: sorted_sums[key].to_numpy() for key in keys} | {
        "weight": sorted_sums["weight_sum"].to_numpy()
    }


def _build_profiles(doc_bundles: dict[str, np.ndarray]) -> pa.Table:
    starts = run_starts(doc_bundles["doc_id"])
    prefix_weights = np.cumsum(doc_bundles["weight"]) - doc_bundles["weight"]
    prefix_weights -= np.repeat(
        prefix_weights[starts], np.diff(starts, append=len(prefix_weights))
    )
    fields = {
        "bundle": doc_bundles["bundle"],
        "holders": doc_bundles["holders"],
        "weight": doc_bundles["weight"],
        "before": prefix_weights,
    }
    bundles = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.table(
        {
            "doc_id": doc_bundles["doc_id"][starts],
            "bundles": to_list_array(bundles, starts),
        }
    )
