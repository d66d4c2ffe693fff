import math

import numpy as np
import pytest

from leadloom.llm.embedding_dedup import ForestConfig, find_near_duplicate_vectors
from tests.helpers import collect_rows
from tests.llm.helpers import reference_connected_components, table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize(
    "forest",
    [
        ForestConfig(recall=1 - 1e-9),
        ForestConfig(recall=1 - 1e-9, leaf_size=200, block_rows=100),
    ],
)
def test_links_are_counted_once_even_in_large_duplicate_clusters(spark, forest):
    rng = np.random.default_rng(1)
    cluster_specs = [
        (300, 0.01),
        (120, 0.0),
        (150, 0.045),
        *[(3, 0.04)] * 60,
        (200, 9.0),
    ]
    vectors = np.concatenate(
        [
            unit(rng.normal(size=32)) + noise * rng.normal(size=(n, 32))
            for n, noise in cluster_specs
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert collect_rows(
        find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, rows), forest)
    ) == [
        (
            vec_id,
            links.sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id, links in enumerate(adjacency)
    ]


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(2)
    bases, orthogonal = unit(rng.normal(size=(2, 2000, 64)))
    orthogonal = unit(
        orthogonal - bases * (bases * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.tile([0.930001, 0.929999], 1000)[:, None]
    vectors = np.concatenate(
        [bases, cosines * bases + np.sqrt(1 - cosines**2) * orthogonal]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    link_counts = np.array(
        collect_rows(
            find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, rows)),
            "vec_id",
            "n_links",
        )
    )[:, 1]
    assert link_counts[::2].mean() >= 0.99
    assert not link_counts[1::2].any()


def test_finds_link_that_depends_on_components_lost_in_quantization(spark):
    small_components = [0.0039] * 2000
    similar = [1.0, 0.4, *small_components]
    dissimilar = [1.0, -0.4, *np.negative(small_components).tolist()]
    rows = [(1, [1.0, 0.0, *small_components], 0), (2, similar, 0), (3, dissimilar, 0)]
    assert (
        unit(np.array(similar[:2]))[0]
        < 0.93
        < unit(np.array(similar)) @ unit(np.array(rows[0][1]))
    )
    actual = collect_rows(
        find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, rows))
    )
    assert actual == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_float32_vectors_are_verified_in_float64(spark):
    rng = np.random.default_rng(3)
    bases, orthogonal = unit(rng.normal(size=(2, 60, 16)))
    orthogonal = unit(
        orthogonal - bases * (bases * orthogonal).sum(axis=1, keepdims=True)
    )
    pairs = np.stack(
        [bases, 0.93 * bases + math.sqrt(1 - 0.93**2) * orthogonal], axis=1
    ).astype(np.float32)
    is_linked = unit(pairs.astype(np.float64)).prod(axis=1).sum(axis=1) >= 0.93
    assert 0 < is_linked.sum() < len(pairs)
    rows = [
        (vec_id, vector, vec_id // 2)
        for vec_id, vector in enumerate(pairs.reshape(-1, 16).tolist())
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, VECTORS_SCHEMA.replace("DOUBLE", "FLOAT"), rows)
    )
    assert collect_rows(result_df, "vec_id", "n_links") == list(
        enumerate(np.repeat(is_linked, 2).astype(int))
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(10 + index, vector, 1) for index, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1.0, 2.0], 2),
        (None, [1.0, 2.0], 1),
    ]
    rows += [(4, [1.0, 2.0], None), (5, [1.0, 2.0], None), (6, [1.0, 2.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, *range(10, 22))]
    assert collect_rows(
        find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, rows))
    ) == [(1, 1, 1, True), (2, 1, 1, False), *singletons]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, [])))
        == []
    )
