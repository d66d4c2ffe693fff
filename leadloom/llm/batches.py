"""Helpers for processing Arrow record batches within a Spark task."""

import ctypes
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of ``text`` each. A longer value is never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*run_starts(end_offsets // max_bytes), len(end_offsets)]
        ):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory held by Arrow and, if available, glibc. Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_rows``. Never splits a batch or yields an empty one."""
    pending, row_count = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(pending)
            pending, row_count = [], 0
    if pending:
        yield pa.concat_batches(pending)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by ``keys``, which must not be null.

    For many small groups, this is much cheaper than having Spark send each group to Python separately.
    """
    pending = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*pending, input_batch])
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        group_starts = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]
        for start, end in pairwise(group_starts):
            yield batch.slice(start, end - start)
        pending = [batch.slice(group_starts[-1])]
    yield from pending


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(
    values: np.ndarray | pa.Array, start_offsets: np.ndarray
) -> pa.ListArray:
    """Split the values into consecutive lists beginning at ``start_offsets``."""
    return pa.ListArray.from_arrays(
        np.append(start_offsets, len(values)).astype(np.int32), values
    )


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric lists into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in input order, so per-word work runs once per ``vocabulary`` entry."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize on ASCII whitespace: space and the characters from tab to carriage return."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pc.list_flatten(token_lists).dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return TokenizedWords(
        encoded.dictionary,
        codes[is_word],
        pc.list_parent_indices(token_lists).to_numpy()[is_word],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    return pd.util.hash_array(
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Compute the SplitMix64 hash of each integer. Distinct integers never collide."""
    bits = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))
