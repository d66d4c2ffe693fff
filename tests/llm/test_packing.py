import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.llm.packing import DEFAULT_COSTS, best_fit_decreasing, pack_documents
from leadloom.llm.tokens import (
    SPLIT_PATTERN,
    BatchTokenizer,
    end_of_text_id,
    read_ranks,
    token_dtype,
)
from tests.helpers import collect_rows
from tests.llm.helpers import DOCS_SCHEMA, generate_text, table

RANKS = read_ranks()
ENCODING = tiktoken.Encoding(
    "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
TOKENIZER = BatchTokenizer(RANKS)
TEXTS = st.lists(
    st.sampled_from(
        [
            " ",
            "  ",
            "\n",
            "\xa0",
            "é",
            "😀",
            "'s",
            "'",
            "the",
            "7",
            "!",
            "\0",
            "<|endoftext|>",
        ]
    )
)


def plain_ids(text: str | None) -> list[int]:
    return [*ENCODING.encode_ordinary(text or ""), end_of_text_id(RANKS)]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.none() | TEXTS.map("".join), min_size=1, max_size=5))
def test_batch_encoding_matches_per_text_encoding(texts):
    token_ids, end_offsets = TOKENIZER.encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, end_offsets[:-1])
    ] == list(map(plain_ids, texts))


def test_uses_best_fit_across_bin_sizes_and_shrinks_bins_to_fit():
    # Size 10 is the cheapest per token, so only the length-13 item opens a larger bin. The length-4 item is alone, so its bin shrinks to the smallest size.
    costs = {4: 6, 10: 10, 16: 20}
    assert best_fit_decreasing([2, 13, 8, 7, 3, 4, 1], costs) == [
        (16, [1, 4]),
        (10, [2, 0]),
        (10, [3, 6]),
        (4, [5]),
    ]


def reference_best_fit_decreasing(
    lengths: list[int], costs: dict, preferred_size: int
) -> list[tuple[int, list[int]]]:
    """Pack items with naive best-fit decreasing, scanning every bin and every remaining item."""
    pending = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    bins = []

    def total_length(items: list[int]) -> int:
        return sum(lengths[item] for item in items)

    def cost_per_token(size: int) -> float:
        packed_tokens = reduce(
            lambda acc, item: acc + lengths[item] * (acc + lengths[item] <= size),
            pending,
            0,
        )
        return costs[size] / packed_tokens

    while pending:
        length = lengths[pending[0]]
        if not any(total_length(items) + length <= size for size, items in bins):
            candidate_sizes = [size for size in costs if size >= length]
            bins.append(
                (
                    (
                        preferred_size
                        if preferred_size in candidate_sizes
                        else min(candidate_sizes, key=cost_per_token)
                    ),
                    [],
                )
            )
        candidate_bins = (
            bin_ for bin_ in bins if total_length(bin_[1]) + length <= bin_[0]
        )
        min(candidate_bins, key=lambda bin_: bin_[0] - total_length(bin_[1]))[1].append(
            pending.pop(0)
        )
    return [
        (
            min((size for size in costs if size >= total_length(items)), key=costs.get),
            items,
        )
        for _, items in bins
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 32), max_size=40),
    st.lists(st.integers(1, 50), min_size=3, max_size=3),
)
def test_packing_matches_reference_and_costs_no_more_than_any_single_bin_size(
    lengths, bin_costs
):
    costs = dict(zip([8, 20, 32], bin_costs))

    def total_cost(bins: list[tuple]) -> int:
        return sum(costs[size] for size, _ in bins)

    packed = best_fit_decreasing(lengths, costs)
    assert packed == min(
        (
            reference_best_fit_decreasing(lengths, costs, preferred_size)
            for preferred_size in (0, *costs)
        ),
        key=total_cost,
    )
    for size in (size for size in costs if size >= max(lengths, default=0)):
        assert total_cost(packed) <= total_cost(
            reference_best_fit_decreasing(lengths, {size: costs[size]}, size)
        )


def test_avoids_bin_sizes_with_low_utilization():
    bins = best_fit_decreasing([1100] * 700, DEFAULT_COSTS)
    assert Counter(size for size, _ in bins) == {8192: 100}


def test_mixed_bin_sizes_cost_less_than_largest_size_alone():
    lengths = np.minimum(
        np.random.default_rng(1).lognormal(6.5, 1.2, 3000).astype(int) + 1, 8192
    ).tolist()
    bins = best_fit_decreasing(lengths, DEFAULT_COSTS)
    assert sum(lengths) / sum(size for size, _ in bins) > 0.995
    assert (
        sum(DEFAULT_COSTS[size] for size, _ in bins)
        < 0.96 * len(best_fit_decreasing(lengths, {8192: 1})) * DEFAULT_COSTS[8192]
    )


def test_packing_preserves_all_tokens_and_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 70))) for doc_id in range(300)
    ] + [(-1, generate_text(rng, 9000)), (None, None)]
    docs_df = table(spark, DOCS_SCHEMA, rows)
    costs = {32: 40, 64: 70, 128: 150}
    packed_df = pack_documents(docs_df, costs, bytes_per_shard=40_000)
    chunks_by_doc = defaultdict(list)
    sequences = packed_df.collect()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.tokens, token_dtype(RANKS))
        assert len(token_ids) == sequence.n_tokens == sum(sequence.lengths)
        assert sequence.capacity == min(
            size for size in costs if size >= len(token_ids)
        )
        for doc_id, start, chunk in zip(
            sequence.doc_ids,
            sequence.starts,
            np.split(token_ids, np.cumsum(sequence.lengths)),
        ):
            chunks_by_doc[doc_id].append((start, chunk.tolist()))
    for doc_id, text in rows:
        expected = plain_ids(text)
        assert sorted(chunks_by_doc[doc_id]) == [
            (start, expected[start : start + 128])
            for start in range(0, len(expected), 128)
        ]
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    repacked_df = pack_documents(docs_df.repartition(3), costs, bytes_per_shard=40_000)
    assert sorted(repacked_df.collect()) == sorted(sequences)


def test_duplicate_rows_are_all_packed_and_distributed_across_shards(spark):
    packed_df = pack_documents(
        table(spark, DOCS_SCHEMA, [(7, "the same")] * 2000).coalesce(2),
        {16: 1},
        bytes_per_shard=50_000,
    )
    docs_per_shard = Counter()
    for shard, count in collect_rows(packed_df, "sequence_id >> 32", "size(doc_ids)"):
        docs_per_shard[shard] += count
    assert docs_per_shard.total() == 2000
    assert max(docs_per_shard.values()) < 600


def test_empty_input_returns_no_sequences(spark):
    assert collect_rows(pack_documents(table(spark, DOCS_SCHEMA, []))) == []
