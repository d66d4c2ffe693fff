"""Compute exact counts of a corpus's frequent word n-grams using Rabin-Karp fingerprints.

Nearly all n-grams are rare, and materializing them as strings would shuffle fifteen times the corpus size. Instead:

1. Each language's texts are hash-partitioned into blocks of a few megabytes.
2. Each block computes polynomial prefix sums over its words, so any n-gram's fingerprint takes one subtraction.
   It sends each fingerprint to its shard, along with a count and the id of the source block.
3. Each shard sums the counts and sends the frequent fingerprints back to their source blocks.
4. Each block compares the words at the occurrences of those fingerprints to resolve hash collisions, and
   materializes only these candidate n-grams. Their counts are then summed by text.

A collision can only increase a fingerprint's count, so it adds a little work but never changes the result. Fingerprints
can therefore be short: a shard number plus three bytes. They are shuffled in packed rows, one per block and shard. Even
a word that makes up a third of the corpus is just one entry in one packed row per block, so there are no hot keys. Only
one number per language is broadcast.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadloom.functions.sql import literal, aliased_columns
from leadloom.llm.batches import (
    to_list_array,
    flat,
    hash_strings,
    run_starts,
    splitmix64,
    string_buffers,
)
from leadloom.operators.joins import broadcast_if_small
from leadloom.session import (
    checkpoint_to_parquet,
    pickle_by_value,
    get_shuffle_partitions,
)

# N-grams never span a phrase delimiter. Words are split on both word separators and phrase delimiters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
WORD_SEPARATORS = " \t"

UNKNOWN_LANGUAGE = "und"

_LETTER, _BLANK, _BREAK = range(3)
# The base is odd so that it is invertible modulo 2^64, where NumPy's unsigned arithmetic wraps.
_HASH_BASE = 0x9FB21C651E98DF25
_SLOT_BYTES = 3
# Longer texts are split at the next phrase delimiter so they can be distributed across blocks.
_CHUNK_CHARS = 1 << 18
# Each task processes a few blocks sequentially, or more if the task count would otherwise be too high.
_BLOCKS_PER_TASK, _MANY_TASKS = 4, 50_000

_BLOCK = ["lang", "block"]
_SHARD = ["lang", "shard"]


class TokenBlock(NamedTuple):
    """Words encoded as ``codes`` into a ``vocabulary``. ``room`` counts the words from each one to its phrase's end."""

    vocabulary: pa.Array
    codes: np.ndarray
    room: np.ndarray


def frequent_ngrams(
    docs: DataFrame,
    min_count: int,
    max_words: int = 5,
    block_bytes: int = 4 << 20,
    slot_bits: int = 22,
) -> DataFrame:
    """Return ``lang, phrase, count`` for n-grams of up to ``max_words`` words that occur at least ``min_count`` times.

    ``docs`` has columns ``doc_id, lang, text``. ASCII letters are lowercased, overlapping occurrences are all counted,
    and a phrase's words are joined by a single space. The empty phrase occurs once per word, so its count is the
    language's total word count.

    A task holds one block of about ``block_bytes`` in memory, or one shard with as many n-grams in ``2^slot_bits``
    slots. Neither setting affects the result. Only text without phrase delimiters, and duplicate rows with the same
    id, cannot be distributed across blocks.
    """
    if not 0 <= slot_bits <= 8 * _SLOT_BYTES or min_count < 1:
        raise ValueError(
            f"slot_bits lies from 0 to {8 * _SLOT_BYTES}, and min_count is positive"
        )

    def count_fingerprints(chunks: pa.Table) -> pa.Table:
        fingerprints_by_length = compute_fingerprints(
            tokenize_block(chunks["text"]),
            max_words,
            chunks["blocks"][0].as_py() << slot_bits,
        )
        fingerprints, counts = np.unique(
            np.concatenate([values for _, values in fingerprints_by_length]),
            return_counts=True,
        )
        shards = fingerprints >> slot_bits
        slots = fingerprints & ((1 << slot_bits) - 1)
        shard_starts = run_starts(shards)
        repeated_indices = np.flatnonzero(counts > 1)
        return _table_with_group_keys(
            chunks,
            _BLOCK,
            shard=shards[shard_starts],
            slots=_pack_slots(slots, shard_starts),
            repeated=_pack_slots(
                slots[repeated_indices], np.searchsorted(repeated_indices, shard_starts)
            ),
            repeats=to_list_array(
                (counts[repeated_indices] - 1).astype(np.int32),
                np.searchsorted(repeated_indices, shard_starts),
            ),
        )

    def find_frequent_fingerprints(partial_counts: pa.Table) -> pa.Table:
        slots, row_starts = _unpack_slots(partial_counts["slots"])
        counts = np.bincount(slots, minlength=1)
        np.add.at(
            counts,
            _unpack_slots(partial_counts["repeated"])[0],
            flat(partial_counts["repeats"]).astype(np.int64),
        )
        frequent_indices = np.flatnonzero((counts >= min_count)[slots])
        candidates = partial_counts.select([*_BLOCK, "shard"]).append_column(
            "slots",
            _pack_slots(
                slots[frequent_indices], np.searchsorted(frequent_indices, row_starts)
            ),
        )
        return candidates.filter(pc.greater(pc.binary_length(candidates["slots"]), 0))

    def verify_candidates(chunks: pa.Table, candidates: pa.Table) -> pa.Table:
        slots, starts = _unpack_slots(candidates["slots"])
        shards = np.repeat(
            candidates["shard"].to_numpy(), np.diff(starts, append=len(slots))
        )
        block = tokenize_block(chunks["text"])
        modulus = chunks["blocks"][0].as_py() << slot_bits
        fingerprints, phrases, counts = count_candidate_ngrams(
            block, max_words, modulus, np.sort(shards << slot_bits | slots)
        )
        starts = run_starts(fingerprints >> slot_bits)
        lines = pc.binary_join(to_list_array(phrases, starts), pa.scalar(b"\n"))
        return _table_with_group_keys(
            chunks,
            ["lang"],
            shard=fingerprints[starts] >> slot_bits,
            lines=lines,
            counts=to_list_array(counts, starts),
        )

    def sum_phrase_counts(partial_counts: pa.Table) -> pa.Table:
        phrases = pc.list_flatten(pc.split_pattern(partial_counts["lines"], "\n"))
        phrase_counts = pa.table(
            {"phrase": phrases, "count": pc.list_flatten(partial_counts["counts"])}
        )
        sums = phrase_counts.group_by("phrase", use_threads=False).aggregate(
            [("count", "sum")]
        )
        sums = sums.filter(pc.greater_equal(sums["count_sum"], min_count))
        return _table_with_group_keys(
            partial_counts, ["lang"], phrase=sums["phrase"], count=sums["count_sum"]
        )

    chunks_df, num_partitions = _assign_blocks(docs, block_bytes)

    def repartition_and_group(df: DataFrame, keys: list[str]):
        # Fresh column ids let both consumers of the blocks appear in one plan, where they reuse the same shuffle.
        return df.repartition(num_partitions, *keys).toDF(*df.columns).groupBy(*keys)

    slots_schema = "lang STRING, block BIGINT, shard BIGINT, slots BINARY"
    fingerprints_df = repartition_and_group(chunks_df, _BLOCK).applyInArrow(
        pickle_by_value(count_fingerprints),
        f"{slots_schema}, repeated BINARY, repeats ARRAY<INT>",
    )
    candidates_df = repartition_and_group(fingerprints_df, _SHARD).applyInArrow(
        pickle_by_value(find_frequent_fingerprints), slots_schema
    )
    cogrouped = repartition_and_group(chunks_df, _BLOCK).cogroup(
        repartition_and_group(candidates_df, _BLOCK)
    )
    partial_counts_df = cogrouped.applyInArrow(
        pickle_by_value(verify_candidates),
        "lang STRING, shard BIGINT, lines BINARY, counts ARRAY<INT>",
    )
    totals_df = repartition_and_group(partial_counts_df, _SHARD).applyInArrow(
        pickle_by_value(sum_phrase_counts), "lang STRING, phrase BINARY, count BIGINT"
    )
    return totals_df.selectExpr("lang", "string(phrase) AS phrase", "count")


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each ``text`` chunk a ``block`` out of its language's ``blocks``. Return the chunks and partition count."""
    texts = docs.filter("text != ''").selectExpr(
        "doc_id", f"coalesce(lang, '{UNKNOWN_LANGUAGE}') AS lang", "text"
    )
    block_counts = checkpoint_to_parquet(
        texts.groupBy("lang").agg(
            *aliased_columns(blocks=f"ceil(sum(octet_length(text)) / {block_bytes})")
        )
    )
    total_blocks = block_counts.selectExpr("coalesce(sum(blocks), 0)").first()[0]

    chunk_size = min(_CHUNK_CHARS, block_bytes)
    chunk_pattern = literal(f"(?s).{{1,{chunk_size}}}+[^{PHRASE_DELIMITERS}]*+")
    split_sql = f"IF(octet_length(text) > {chunk_size}, regexp_extract_all(text, {chunk_pattern}, 0), array(text))"
    chunks = texts.selectExpr(
        "doc_id", "lang", f"posexplode_outer({split_sql}) AS (place, text)"
    )
    assigned_chunks = chunks.join(broadcast_if_small(block_counts), "lang").selectExpr(
        "lang",
        "pmod(xxhash64(doc_id, place, text), blocks) AS block",
        "blocks",
        "binary(text) AS text",
    )
    return assigned_chunks, max(
        get_shuffle_partitions(docs.sparkSession),
        min(total_blocks // _BLOCKS_PER_TASK, _MANY_TASKS),
    )


def tokenize_block(texts: pa.ChunkedArray) -> TokenBlock:
    """Split texts into words. The end of a text acts as a phrase delimiter."""
    data = np.frombuffer(b"\n".join([b"", *texts.to_pylist(), b""]).lower(), np.uint8)
    class_by_byte = np.full(256, _LETTER, np.uint8)
    (
        class_by_byte[list(WORD_SEPARATORS.encode())],
        class_by_byte[list(PHRASE_DELIMITERS.encode())],
    ) = (_BLANK, _BREAK)
    byte_classes = class_by_byte[data]
    is_letter = byte_classes == _LETTER
    word_boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    words = _to_binary_array(
        data[is_letter], np.append(0, np.cumsum(ends - starts))
    ).dictionary_encode()

    phrase_offsets = np.searchsorted(starts, np.flatnonzero(byte_classes == _BREAK))
    remaining_words = np.repeat(
        phrase_offsets[1:], np.diff(phrase_offsets)
    ) - np.arange(len(starts))
    return TokenBlock(words.dictionary, words.indices.to_numpy(), remaining_words)


def compute_fingerprints(
    block: TokenBlock, max_words: int, modulus: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram start positions and fingerprints modulo ``modulus`` for each length from 1 to ``max_words``.

    If ``prefix_sums[i]`` is the sum of ``word[j] * base^j`` for j < i, the n words starting at i have the
    position-independent polynomial hash ``(prefix_sums[i + n] - prefix_sums[i]) / base^i``.
    """

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(block.codes), base, np.uint64))

    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(hash_strings(block.vocabulary)[block.codes] * powers(_HASH_BASE)),
    )
    inverse_powers = powers(pow(_HASH_BASE, -1, 1 << 64))
    for length in range(1, max_words + 1):
        positions = np.flatnonzero(block.room >= length)
        hashes = (
            prefix_sums[positions + length] - prefix_sums[positions]
        ) * inverse_powers[positions]
        yield positions, (splitmix64(hashes) % np.uint64(modulus)).astype(np.int64)


def count_candidate_ngrams(
    block: TokenBlock, max_words: int, modulus: int, frequent_fingerprints: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the fingerprint, text and count of each distinct n-gram with a frequent fingerprint, in fingerprint order.

    N-grams are identified by their prefix's id and their last word, never by a hash. An n-gram with an infrequent
    prefix is pruned, since it cannot be frequent itself.
    """
    frequent_set = pa.array(frequent_fingerprints)
    num_words = len(block.codes)
    results = [(np.zeros(1, np.int64), pa.array([b""]), np.array([num_words]))]
    id_by_position = np.zeros(num_words, np.int64)
    phrases = None
    for length, (positions, fingerprints) in enumerate(
        compute_fingerprints(block, max_words, modulus), 1
    ):
        candidates = np.flatnonzero(id_by_position[positions] >= 0)
        matches = candidates[
            pc.is_in(fingerprints[candidates], frequent_set).to_numpy(
                zero_copy_only=False
            )
        ]
        positions = positions[matches]
        fingerprints = fingerprints[matches]
        prefix_ids = id_by_position[positions]
        last_word_codes = block.codes[positions + length - 1]
        ngram_ids = (
            pa.array(prefix_ids * len(block.vocabulary) + last_word_codes)
            .dictionary_encode()
            .indices.to_numpy()
        )
        representatives = np.empty(ngram_ids.max(initial=-1) + 1, np.int64)
        representatives[ngram_ids] = np.arange(len(ngram_ids))

        last_words = block.vocabulary.take(last_word_codes[representatives])
        phrases = (
            last_words
            if length == 1
            else pc.binary_join_element_wise(
                phrases.take(prefix_ids[representatives]), last_words, b" "
            )
        )
        results.append((fingerprints[representatives], phrases, np.bincount(ngram_ids)))
        id_by_position = np.full(num_words, -1, np.int64)
        id_by_position[positions] = ngram_ids
    fingerprints, phrases, counts = zip(*results)
    order = np.argsort(np.concatenate(fingerprints))
    return (
        np.concatenate(fingerprints)[order],
        pa.concat_arrays(phrases).take(order),
        np.concatenate(counts)[order].astype(np.int32),
    )


def _table_with_group_keys(
    group: pa.Table, keys: list[str], **columns: pa.Array | np.ndarray
) -> pa.Table:
    """Build a table with the group's ``keys`` repeated on every row, followed by ``columns``."""
    num_rows = len(next(iter(columns.values())))
    return pa.table({key: pa.repeat(group[key][0], num_rows) for key in keys} | columns)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_slots(slots: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack the low bytes of ``slots`` into one binary value per run, with runs beginning at ``starts``."""
    low_bytes = slots.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :_SLOT_BYTES]
    return _to_binary_array(
        low_bytes.ravel(), np.append(starts, len(slots)) * _SLOT_BYTES
    )


def _unpack_slots(packed_slots: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = string_buffers(packed_slots.combine_chunks())
    slots = (
        np.pad(data.reshape(-1, _SLOT_BYTES), [(0, 0), (0, 4 - _SLOT_BYTES)])
        .view("<u4")
        .ravel()
    )
    return slots.astype(np.int64), offsets[:-1] // _SLOT_BYTES
