"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Documents are split only if they exceed the maximum sequence length. Chunks are hash-partitioned into shards, so
every shard has the same length distribution, and each shard is packed by one task.
"""

import math
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from itertools import accumulate, pairwise
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadloom.functions.sql import aliased_columns
from leadloom.llm.batches import to_list_array, split_batches_by_bytes
from leadloom.llm.tokens import BatchTokenizer, read_ranks
from leadloom.session import pickle_by_value


def training_cost(length: int) -> float:
    """Estimate a sequence's cost in tokens: fixed overhead, one per position, and a quadratic attention term."""
    return 128 + length + length**2 / 32768


DEFAULT_COSTS = {
    length: training_cost(length) for length in (512, 1024, 2048, 4096, 8192)
}

_CHUNK_SCHEMA = "doc_id BIGINT, start BIGINT, length INT, copy INT, tokens BINARY"
_SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, capacity INT, n_tokens INT, doc_ids ARRAY<BIGINT>, starts ARRAY<BIGINT>, "
    "lengths ARRAY<INT>, tokens BINARY"
)


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    vocabulary_path: str | None = None,
    bytes_per_shard: int = 16 << 20,
) -> DataFrame:
    """Tokenize and pack ``doc_id, text`` into sequences of the lengths in ``costs``, returning one row per sequence.

    Each sequence has a ``sequence_id``, ``capacity`` and ``n_tokens``. ``doc_ids``, ``starts`` and ``lengths`` list
    the document spans it contains, in order. ``tokens`` holds the unpadded token ids as ``tokens.token_dtype``.
    ``vocabulary_path`` is a file on the submitting machine; see ``tokens.read_ranks``.

    Every row is packed, including duplicates and rows with a null id. Each document ends with an end-of-text token,
    so a null or empty text produces only that token. Invalid UTF-8 is replaced with U+FFFD. Chunks of equal length
    are ordered by id. Empty input returns no sequences, and other columns are ignored.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "packing needs at least one length, and lengths and costs above 0"
        )
    costs, max_length = dict(costs), max(costs)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        read_ranks(vocabulary_path)
    )
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "make_valid_utf8(text) AS text"
    )
    # Add a per-row overhead, since even a row with empty text takes up space in its shard.
    total_bytes = (
        docs.agg(*aliased_columns(total="sum(coalesce(octet_length(text), 0) + 100L)"))
        .first()
        .total
    )
    num_shards = math.ceil((total_bytes or 1) / bytes_per_shard)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(broadcast_ranks.value)
        copy_counts = Counter()
        for batch in split_batches_by_bytes(batches, 2 << 20):
            yield _chunk_documents(
                batch["doc_id"].to_pylist(),
                *tokenizer.encode(batch["text"]),
                max_length,
                copy_counts,
            )

    def pack_chunks(chunks: pa.Table) -> pa.Table:
        return _pack_shard(chunks, costs)

    chunks_df = texts.mapInArrow(pickle_by_value(tokenize_and_chunk), _CHUNK_SCHEMA)
    sharded_df = chunks_df.selectExpr(
        "*",
        f"CAST(pmod(xxhash64(doc_id, start, copy, tokens), {num_shards}) AS INT) AS shard",
    )
    return (
        sharded_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pickle_by_value(pack_chunks), _SEQUENCE_SCHEMA)
    )


def best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack ``lengths`` into bins, longest first, and return each bin's capacity and item indices.

    Each item goes into the bin, of any size, with the least free space that fits it. If none fits, a new bin is opened
    with the size that has the lowest cost per token when filled with this item and the remaining ones. Finally, every
    bin is shrunk to the cheapest size that holds its contents.

    This lookahead can count the same small items toward many bins. Packing is therefore also run once per size,
    opening that size whenever the item fits, and the cheapest result is returned. It never costs more than using a
    single size.
    """
    order = sorted(range(len(lengths)), key=lambda index: -lengths[index])
    lengths_desc = [lengths[index] for index in order]
    prefix_sums = [0, *accumulate(lengths_desc)]

    @cache
    def choose_bin_size(position: int) -> int:
        candidate_sizes = (
            size for size in sorted(costs) if size >= lengths_desc[position]
        )
        return min(
            candidate_sizes,
            key=lambda size: costs[size]
            / max(_greedy_fill(lengths_desc, prefix_sums, position, size), 1),
        )

    def pack_with_preferred_size(preferred_size: int) -> list[tuple[int, list[int]]]:
        bins = _fill_bins(
            lengths_desc,
            lambda position: (
                preferred_size
                if lengths_desc[position] <= preferred_size
                else choose_bin_size(position)
            ),
        )
        bin_loads = (
            sum(lengths_desc[position] for position in positions) for positions in bins
        )
        sizes = (
            min((size for size in sorted(costs) if size >= load), key=costs.get)
            for load in bin_loads
        )
        return [
            (size, [order[position] for position in positions])
            for size, positions in zip(sizes, bins)
        ]

    return min(
        map(pack_with_preferred_size, [-1, *sorted(costs)]),
        key=lambda bins: sum(costs[size] for size, _ in bins),
    )


def _greedy_fill(
    lengths_desc: list[int], prefix_sums: list[int], position: int, capacity: int
) -> int:
    """Return the token count of a bin filled greedily from ``position`` on, adding consecutive items in one step."""
    free_space = capacity
    while (position := bisect_left(lengths_desc, -free_space, position, key=neg)) < len(
        lengths_desc
    ):
        stop = bisect_right(prefix_sums, prefix_sums[position] + free_space) - 1
        free_space = free_space - (prefix_sums[stop] - prefix_sums[position])
        position = stop
    return capacity - free_space


def _fill_bins(
    lengths_desc: list[int], choose_bin_size: Callable[[int], int]
) -> list[list[int]]:
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for position, length in enumerate(lengths_desc):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space = choose_bin_size(position)
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(position)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def _chunk_documents(
    doc_ids: list,
    token_ids: np.ndarray,
    doc_ends: np.ndarray,
    max_length: int,
    copy_counts: Counter,
) -> pa.RecordBatch:
    """Split documents into chunks of at most ``max_length`` tokens.

    ``copy`` numbers the duplicate chunks within a task and acts as a salt to spread them across shards.
    """
    rows = []
    for doc_id, (doc_start, doc_end) in zip(doc_ids, pairwise([0, *doc_ends.tolist()])):
        for start in range(doc_start, doc_end, max_length):
            chunk = token_ids[start : min(start + max_length, doc_end)]
            key = doc_id, start - doc_start, zlib.crc32(chunk)
            copy_counts[key] += 1
            rows.append(
                (
                    doc_id,
                    start - doc_start,
                    len(chunk),
                    copy_counts[key],
                    chunk.tobytes(),
                )
            )
    fields = {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int32(),
        "copy": pa.int32(),
        "tokens": pa.binary(),
    }
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=pa.schema(fields)
    )


def _pack_shard(chunks: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    """Pack one shard. Chunks are sorted first so that the result does not depend on input order."""
    chunks = chunks.sort_by(
        [(column, "ascending") for column in ("doc_id", "start", "tokens")]
    )
    capacities, bins = zip(*best_fit_decreasing(chunks["length"].to_pylist(), costs))
    packed = chunks.take(np.concatenate(bins)).combine_chunks().to_batches()[0]
    offsets = np.cumsum([0, *map(len, bins)])
    tokens = packed["tokens"].to_pylist()
    return pa.table(
        {
            "sequence_id": (packed["shard"][0].as_py() << 32) + np.arange(len(bins)),
            "capacity": np.array(capacities, np.int32),
            "n_tokens": np.add.reduceat(
                packed["length"].to_numpy(), offsets[:-1], dtype=np.int32
            ),
            "doc_ids": to_list_array(packed["doc_id"], offsets[:-1]),
            "starts": to_list_array(packed["start"], offsets[:-1]),
            "lengths": to_list_array(packed["length"], offsets[:-1]),
            "tokens": [b"".join(tokens[start:end]) for start, end in pairwise(offsets)],
        }
    )
