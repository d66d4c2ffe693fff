"""Connected components of a single graph, or of one graph per group.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converges in O(log^2 n) iterations on any graph. Between steps,
each task also contracts the edges in its partition. A graph that fits in one partition therefore
converges in the first iteration, and only larger graphs need more.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from leadloom.functions.sql import aliased_columns
from leadloom.operators.joins import null_safe_join
from leadloom.session import LoopState, checkpoint_to_parquet, pickle_by_value


def find_connected_components(
    edges_df: DataFrame, group_keys: Sequence[str] = (), edges_per_task: int = 2_000_000
) -> DataFrame:
    """Map each node to the smallest id in its component, returned as ``lower_id``.

    Each row of ``edges_df`` links an ``id`` to a smaller ``lower_id``. Each value of ``group_keys``, which
    must be non-null, defines a separate graph. The smallest node of a component has no row in the result.
    A task holds about ``edges_per_task`` edges in memory at a time.
    """
    group_keys = list(group_keys)

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _contract_edges(batch, group_keys)
            for batch in _rebatch(batches, edges_per_task)
        )

    edges_df = edges_df.select(*group_keys, "id", "lower_id")
    converged_dfs = []
    edges_state = LoopState()
    with LoopState() as repartition_state, LoopState() as unconverged_state:
        while True:
            partitioned_df = _repartition_edges(
                edges_df, group_keys, edges_per_task, repartition_state
            )
            edges_df = edges_state.save(
                partitioned_df.mapInPandas(
                    pickle_by_value(contract_partition), edges_df.schema
                )
            )
            unconverged_df = unconverged_state.save(
                _find_inner_nodes(edges_df, group_keys)
                .selectExpr(*group_keys, "true AS unsettled")
                .distinct()
            )
            if unconverged_df.isEmpty():
                return reduce(DataFrame.union, [*converged_dfs, edges_df])
            if group_keys:
                converged_dfs.append(
                    checkpoint_to_parquet(
                        edges_df.join(unconverged_df, group_keys, "left_anti")
                    )
                )
                edges_df = edges_df.join(unconverged_df, group_keys, "left_semi")
            edges_df = _small_star(_large_star(edges_df, group_keys), group_keys)


def find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node connected to each of nodes 0 to ``num_nodes - 1``. Each ``endpoints`` column is an edge.

    Alternates hooking roots onto smaller roots with path compression, until no edge joins two trees.
    """
    root = np.arange(num_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return root


def _repartition_edges(
    edges_df: DataFrame, group_keys: list[str], edges_per_task: int, state: LoopState
) -> DataFrame:
    """Co-locate as many edges of a graph as fit in one task, to maximize local contraction."""
    if group_keys:
        return edges_df.hint("rebalance", *group_keys)
    checkpointed_df = state.save(edges_df)
    return checkpointed_df.coalesce(
        max(math.ceil(checkpointed_df.count() / edges_per_task), 1)
    )


def _find_inner_nodes(edges_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Find nodes that violate the star structure: they point to a smaller node and have at least one other edge."""
    endpoints_df = edges_df.selectExpr(
        *group_keys,
        "inline(array(struct(id, true AS points), struct(lower_id AS id, false AS points)))",
    )
    return (
        endpoints_df.groupBy(*group_keys, "id")
        .agg(*aliased_columns(is_inner="bool_or(points) AND count(*) > 1"))
        .where("is_inner")
    )


def _large_star(edges_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy(*group_keys, "id")
        .agg(*aliased_columns(smallest="min(lower_id)"))
        .withColumnRenamed("id", "lower_id")
    )
    joined_df = null_safe_join(
        edges_df, min_neighbour_df, [*group_keys, "lower_id"], "left"
    )
    return joined_df.selectExpr(
        *group_keys, "id", "coalesce(smallest, lower_id) AS lower_id"
    ).distinct()


def _small_star(edges_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy(*group_keys, "id").agg(
        *aliased_columns(smallest="min(lower_id)")
    )
    joined_df = null_safe_join(edges_df, min_neighbour_df, [*group_keys, "id"])
    return joined_df.selectExpr(
        *group_keys,
        "IF(lower_id = smallest, id, lower_id) AS id",
        "smallest AS lower_id",
    ).distinct()


def _rebatch(
    batches: Iterator[pd.DataFrame], batch_size: int
) -> Iterator[pd.DataFrame]:
    buffer, num_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            buffer.append(batch.iloc[start : start + batch_size])
            num_rows += len(buffer[-1])
            if num_rows >= batch_size:
                yield pd.concat(buffer)
                buffer, num_rows = [], 0
    if buffer:
        yield pd.concat(buffer)


def _contract_edges(edges: pd.DataFrame, group_keys: list[str]) -> pd.DataFrame:
    """Contract each component in the batch to a star centred on its smallest id, preserving connectivity."""
    graph_ids = (
        edges.groupby(group_keys).ngroup().to_numpy()
        if group_keys
        else np.zeros(len(edges), np.int64)
    )
    ids = np.concatenate([edges["id"], edges["lower_id"]])
    node_codes = (
        np.tile(graph_ids, 2) * len(ids) + np.unique(ids, return_inverse=True)[1]
    )
    _, first_indices, endpoints = np.unique(
        node_codes, return_index=True, return_inverse=True
    )
    root = find_component_roots(endpoints.reshape(2, -1), len(first_indices))
    non_root_nodes = np.flatnonzero(root != np.arange(len(root)))
    star_edges = (
        edges[group_keys]
        .iloc[first_indices[non_root_nodes] % len(edges)]
        .reset_index(drop=True)
    )
    return star_edges.assign(
        id=ids[first_indices[non_root_nodes]],
        lower_id=ids[first_indices[root[non_root_nodes]]],
    )
