from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.llm.batches import coalesce_batches, iter_sorted_groups


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 3))).map(sorted),
    st.integers(1, 6),
)
def test_groups_are_preserved_across_batch_boundaries(rows, batch_size):
    schema = pa.schema({"letter": pa.string(), "number": pa.int64()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    groups = iter_sorted_groups(table.to_batches(batch_size), schema.names)
    actual = [[tuple(row.values()) for row in group.to_pylist()] for group in groups]
    assert actual == [list(group) for _, group in groupby(rows)]


def test_coalesce_does_not_split_batches_or_emit_empty_batches():
    schema = pa.schema({"number": pa.int64()})
    batches = [
        pa.record_batch([numbers], schema=schema)
        for numbers in ([1], [], [2, 3, 4], [5, 6, 7], [8], [])
    ]
    assert [batch["number"].to_pylist() for batch in coalesce_batches(batches, 3)] == [
        [1, 2, 3, 4],
        [5, 6, 7],
        [8],
    ]
    assert list(coalesce_batches(batches[-1:], 3)) == []
