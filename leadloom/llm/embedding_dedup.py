"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane through the origin, and vectors close to the
hyperplane spill into both children. The hyperplanes are data-independent, so routing a vector to its leaves
needs no shuffle, and the probability that a pair shares a leaf depends only on its angle. Tree depth is derived
from each label's vector count and spread, and the number of trees from the target recall.

Vectors are quantized to int8 codes for routing and for replication to their many leaves. Within a leaf, codes
are prefiltered with a threshold relaxed by the worst-case quantization error, so no link is lost. Only the
remaining candidates are joined back to their original vectors and verified in double precision.

The full list of pairs is never materialized. Each pair is counted only in the first leaf that contains it, which
a task determines by rerouting both codes. Tasks emit only each vector's link count and connected component.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist, fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.sql import aliased_columns
from leadloom.llm.batches import (
    to_list_array,
    flat,
    coalesce_batches,
    splitmix64,
    iter_sorted_groups,
    string_buffers,
)
from leadloom.llm.rows import deduplicate_by_id
from leadloom.operators.components import (
    find_component_roots,
    find_connected_components,
)
from leadloom.operators.joins import null_safe_join
from leadloom.session import checkpoint_to_parquet, pickle_by_value

# Number of hyperplanes shared by the nodes at each tree level.
_PLANES_PER_LEVEL = 8
# Fixed-point scale for hyperplane components, so that projections are identical on every machine.
_PLANE_STEPS = 1024

# Approximate batch size for rerouting codes that have a neighbor.
_REROUTE_BATCH_ROWS = 4096

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_LEAF_KEYS = ["leaf", *_VECTOR_SPACE_KEYS]
_TILE_KEYS = [*_LEAF_KEYS, "row_block", "column_block"]


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the random-projection forest.

    Two vectors are linked if their cosine similarity is at least ``threshold``. A pair exactly at the threshold
    is found with probability ``recall``, and closer pairs with higher probability. ``spill`` is the overlap
    on each side of a hyperplane, in standard deviations of the projected distance between such a pair.
    ``leaf_size`` is the target number of vectors per leaf. Leaves with more than ``block_rows`` vectors are
    split into blocks of about that size and compared in tiles of two blocks.
    """

    threshold: float = 0.93
    recall: float = 0.999
    spill: float = 0.2
    leaf_size: int = 128
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and 0 <= self.spill <= 0.25
        ):
            raise ValueError(
                f"threshold and recall lie between 0 and 1, and spill from 0 to 0.25: {self}"
            )

    @property
    def margin(self) -> float:
        """Distance from 0 within which a projection onto a standard normal direction spills into both children."""
        return self.spill * math.acos(self.threshold)

    def depth(self, count: str, mean_cosine: str) -> str:
        """Return a SQL expression for the depth that reduces ``count`` vectors to about ``leaf_size`` per leaf."""
        angle = f"greatest(acos(least({mean_cosine}, 1)), pi() / 3)"
        collision_prob = f"1 - {angle} / pi() + {self.margin * math.sqrt(2 / math.pi)}D"
        return f"CAST(greatest(ceil(ln({self.leaf_size} / {count}) / ln({collision_prob})), 0) AS INT)"

    def trees(self, depth: int) -> int:
        """Return the number of trees needed for a pair at the threshold to share a leaf with probability ``recall``."""
        normal = NormalDist()
        sine = math.sqrt(1 - self.threshold**2)
        if depth == 0 or sine == 0:
            return 1
        projections = (normal.inv_cdf((step + 0.5) / 4000) for step in range(4000))
        split_prob = 2 * fmean(
            (x > self.margin) * normal.cdf((-self.margin - self.threshold * x) / sine)
            for x in projections
        )
        return math.ceil(
            math.log(1 - self.recall)
            / math.log1p(-((1 - max(split_prob, 1e-3)) ** depth))
        )


DEFAULT_FOREST_CONFIG = ForestConfig()


def find_near_duplicate_vectors(
    vectors: DataFrame, config: ForestConfig = DEFAULT_FOREST_CONFIG
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Takes rows of ``vec_id, embedding, label`` and returns ``vec_id, n_links, component_id, kept``.

    Only vectors with the same label and dimension are compared. Links are verified in double precision, so none
    falls below the threshold. Each component is identified by its smallest id, which is the row marked as kept.
    A vector has no links if its label is null, or if it is null, zero or contains a null or non-finite value.
    Rows are deduplicated by id as in ``deduplicate_by_id``, and rows with a null id are dropped. Empty input
    produces empty output, and other columns are ignored.
    """
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector", "label"
    )
    deduped = deduplicate_by_id(typed.filter("vec_id IS NOT NULL"), "vec_id")
    routed = checkpoint_to_parquet(_route_to_leaves(_unit_vectors(deduped), config))
    oversized_members = checkpoint_to_parquet(_oversized_leaf_members(routed, config))
    member_vectors = _unit_vectors(
        deduped.join(oversized_members, "vec_id", "left_semi")
    ).select("vec_id", "vector")
    cliques = checkpoint_to_parquet(
        _find_cliques(oversized_members.join(member_vectors, "vec_id"), config)
    )
    layouts = checkpoint_to_parquet(
        _plan_block_layouts(oversized_members.join(cliques, "vec_id", "left"), config)
    )
    members = (
        routed.join(cliques, "vec_id", "left")
        .selectExpr("*", "explode(leaves) AS leaf")
        .drop("leaves")
    )
    tiles = _assign_tiles(members, layouts)

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filtered = (
            _filter_rows_with_neighbors(tile, config.threshold)
            for tile in iter_sorted_groups(batches, _TILE_KEYS)
        )
        for batch in _split_batches_by_column(
            _split_batches_by_column(
                coalesce_batches(filtered, _REROUTE_BATCH_ROWS), "dimensions"
            ),
            "depth",
        ):
            rerouted = iter_sorted_groups(
                [_with_earlier_leaves(batch, config)], _TILE_KEYS
            )
            yield pa.concat_batches(
                [_filter_tile_candidates(tile, config.threshold) for tile in rerouted]
            ).drop_columns(["code"])

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_links(tile, config.threshold)

    by_tile = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    schema = f"{tiles.drop('code').schema.toDDL()}, earlier ARRAY<BIGINT>"
    candidates = checkpoint_to_parquet(
        by_tile.mapInArrow(pickle_by_value(prefilter), schema)
    )
    candidate_tiles = candidates.join(deduped.drop("label"), "vec_id").groupBy(
        *_TILE_KEYS
    )
    verified = candidate_tiles.applyInArrow(
        pickle_by_value(verify), "vec_id BIGINT, n_links BIGINT, lower_id BIGINT"
    )
    clique_stats = cliques.groupBy("clique").agg(
        *aliased_columns(n_links="count(*) - 1", lower_id="min(vec_id)")
    )
    link_stats = checkpoint_to_parquet(
        verified.unionByName(
            null_safe_join(cliques, clique_stats, ["clique"]).drop("clique")
        )
    )

    components = find_connected_components(
        link_stats.filter("lower_id < vec_id").selectExpr("vec_id AS id", "lower_id")
    )
    return (
        deduped.select("vec_id")
        .join(
            link_stats.groupBy("vec_id").agg(*aliased_columns(n_links="sum(n_links)")),
            "vec_id",
            "left",
        )
        .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(lower_id, vec_id) AS component_id",
            "lower_id IS NULL AS kept",
        )
    )


def _unit_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid vectors and L2-normalize the rest."""

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_column(batches, "dimensions"):
            vectors = _vector_matrix(batch)
            is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            unit_vectors = _l2_normalize(vectors[is_valid])
            vector_array = to_list_array(
                unit_vectors.ravel(),
                np.arange(len(unit_vectors)) * unit_vectors.shape[1],
            )
            yield batch.filter(is_valid).drop_columns(["vector"]).append_column(
                "vector", vector_array
            )

    doubles = F.col("vector").cast("ARRAY<DOUBLE>")
    non_empty = df.filter("label IS NOT NULL AND size(vector) > 0").withColumn(
        "vector", doubles
    )
    with_dimensions = non_empty.selectExpr(
        "vec_id",
        "CAST(label AS STRING) AS label",
        "size(vector) AS dimensions",
        "vector",
    )
    return with_dimensions.mapInArrow(
        pickle_by_value(normalize),
        "vec_id BIGINT, label STRING, dimensions INT, vector ARRAY<DOUBLE>",
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, rescaling first to avoid overflow when squaring."""
    doubles = vectors.astype(np.float64, copy=False)
    scaled = doubles / np.abs(doubles).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _route_to_leaves(unit_vectors: DataFrame, config: ForestConfig) -> DataFrame:
    """Replace each vector with its tree ``depth``, its quantized ``code`` and the ``leaves`` it is routed to."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_column(
            _split_batches_by_column(batches, "dimensions"), "depth"
        ):
            quantized = batch.drop_columns(["vector"]).append_column(
                "code", _quantize_vectors(_vector_matrix(batch))
            )
            yield quantized.append_column(
                "leaves",
                _group_by_row(*_traverse_trees(quantized, config), len(quantized)),
            )

    space_stats = unit_vectors.groupBy(*_VECTOR_SPACE_KEYS).agg(
        F.count("*").alias("count"), _mean_vector().alias("mean")
    )
    depths = checkpoint_to_parquet(
        space_stats.selectExpr(
            *_VECTOR_SPACE_KEYS,
            f"{config.depth('count', _dot('mean', 'mean'))} AS depth",
        )
    )
    schema = f"{unit_vectors.drop('vector').schema.toDDL()}, depth INT, code BINARY, leaves ARRAY<BIGINT>"
    return null_safe_join(unit_vectors, depths, _VECTOR_SPACE_KEYS).mapInArrow(
        pickle_by_value(route), schema
    )


def _quantize_vectors(vectors: np.ndarray) -> pa.Array:
    """Quantize each vector to int8, scaled so that its largest absolute component is 127."""
    quantized = np.rint(
        vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))
    ).astype(np.int8)
    return pa.array(map(np.ndarray.tobytes, quantized), pa.binary())


def _traverse_trees(
    batch: pa.RecordBatch, config: ForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Route codes through every tree and return parallel arrays of row indices and leaf ids.

    All rows must have the same dimension and depth. A node's id is a hash of its path from the root.
    """
    codes, assignments = _quantized_matrix(batch), []
    margins = config.margin * _PLANE_STEPS * np.sqrt(np.square(codes).sum(axis=1))
    depth = batch["depth"][0].as_py()
    for tree in range(config.trees(depth)):
        rng = np.random.default_rng([config.seed, tree])
        rows = np.arange(len(codes))
        nodes = splitmix64(np.full(len(codes), tree))
        for _ in range(depth):
            planes = np.rint(
                _PLANE_STEPS * rng.standard_normal((codes.shape[1], _PLANES_PER_LEVEL))
            )
            projections = (codes @ planes)[rows, nodes % np.uint64(_PLANES_PER_LEVEL)]
            left = projections < margins[rows]
            right = projections >= -margins[rows]
            rows = np.concatenate([rows[left], rows[right]])
            nodes = splitmix64(np.concatenate([nodes[left], ~nodes[right]]))
        assignments.append((rows, nodes.view(np.int64)))
    rows, leaves = map(np.concatenate, zip(*assignments))
    return rows, leaves


def _with_earlier_leaves(
    members: pa.RecordBatch, config: ForestConfig
) -> pa.RecordBatch:
    """Add an ``earlier`` column listing each code's leaves with an id lower than its current ``leaf``.

    These are recomputed because shuffling them would be quadratic in the number of leaves per vector.
    """
    rows, leaves = _traverse_trees(members, config)
    is_earlier = leaves < members["leaf"].to_numpy()[rows]
    return members.append_column(
        "earlier", _group_by_row(rows[is_earlier], leaves[is_earlier], len(members))
    )


def _group_by_row(rows: np.ndarray, values: np.ndarray, num_rows: int) -> pa.ListArray:
    order = np.argsort(rows, kind="stable")
    return to_list_array(
        values[order], np.searchsorted(rows[order], np.arange(num_rows))
    )


def _oversized_leaf_members(routed: DataFrame, config: ForestConfig) -> DataFrame:
    """Return one row per vector and leaf for leaves larger than one block, with the leaf size as ``count``."""
    members = routed.selectExpr(
        "vec_id", *_VECTOR_SPACE_KEYS, "explode(leaves) AS leaf"
    )
    oversized_leaves = checkpoint_to_parquet(
        members.groupBy(*_LEAF_KEYS).count().filter(f"count > {config.block_rows}")
    )
    return null_safe_join(members, oversized_leaves, _LEAF_KEYS)


def _find_cliques(oversized_members: DataFrame, config: ForestConfig) -> DataFrame:
    """Assign a ``clique`` to each vector within half the threshold angle of an oversized leaf's centroid.

    Hyperplanes cannot split a large cluster of near-duplicates. By the triangle inequality, all vectors this
    close to one centroid are linked, so pairwise comparison can be skipped. A vector that qualifies in several
    leaves joins the clique of the largest.
    """
    centroids = checkpoint_to_parquet(
        oversized_members.groupBy(*_LEAF_KEYS).agg(_mean_vector().alias("centre"))
    )
    with_centroids = null_safe_join(oversized_members, centroids, _LEAF_KEYS)
    half_angle_cosine = math.sqrt((1 + config.threshold) / 2) + 1e-9
    near_centroid = with_centroids.filter(
        f"{_dot('vector', 'centre')} > {half_angle_cosine}D * sqrt({_dot('centre', 'centre')})"
    )
    largest_leaves = near_centroid.groupBy("vec_id").agg(
        *aliased_columns(leaf=f"max(struct(count, {', '.join(_LEAF_KEYS)}))")
    )
    clique_ids = largest_leaves.groupBy("leaf").agg(
        *aliased_columns(clique="min(vec_id)")
    )
    return null_safe_join(largest_leaves, clique_ids, ["leaf"]).select(
        "vec_id", "clique"
    )


def _plan_block_layouts(
    oversized_members: DataFrame, config: ForestConfig
) -> DataFrame:
    """Compute how many blocks each oversized leaf needs for its ``largest`` clique and for its other vectors."""
    clique_size_expr = "IF(clique IS NULL, 0, count)"
    clique_counts = oversized_members.groupBy(*_LEAF_KEYS, "clique").count()
    return clique_counts.groupBy(*_LEAF_KEYS).agg(
        *aliased_columns(
            largest=f"max_by(clique, struct({clique_size_expr}, clique))",
            loose_blocks=f"ceil((sum(count) - max({clique_size_expr})) / {config.block_rows})",
            clique_blocks=f"ceil(max({clique_size_expr}) / {config.block_rows})",
        )
    )


def _assign_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Hash-partition each leaf into blocks and replicate each block to every tile that uses it as row or column.

    A leaf without a layout is a single block. Tiles between blocks of a leaf's largest clique are skipped.
    """
    with_layouts = null_safe_join(members, layouts, _LEAF_KEYS, "left").fillna(
        {"loose_blocks": 1, "clique_blocks": 0}
    )
    block_expr = "IF(clique = largest, loose_blocks + pmod(hash(vec_id), clique_blocks), pmod(hash(vec_id), loose_blocks))"
    partners_expr = "sequence(0, IF(block < loose_blocks, loose_blocks + clique_blocks, loose_blocks) - 1)"
    with_blocks = with_layouts.filter("loose_blocks > 0").selectExpr(
        "*", f"{block_expr} AS block"
    )
    return with_blocks.selectExpr(
        "*", f"explode({partners_expr}) AS partner"
    ).selectExpr(
        *members.columns,
        "block",
        "least(block, partner) AS row_block",
        "greatest(block, partner) AS column_block",
    )


def _filter_rows_with_neighbors(
    tile: pa.RecordBatch, threshold: float
) -> pa.RecordBatch:
    """Keep rows whose code is similar enough to another row's to be a possible link."""
    rows, columns, _ = _find_similar_pairs(tile, *_prepare_prefilter(tile, threshold))
    return tile.take(np.union1d(rows, columns)) if len(rows) else tile.slice(0, 0)


def _filter_tile_candidates(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Keep rows with a possible link that is not already counted in a clique or an earlier leaf."""
    return tile.take(np.unique(_links(tile, *_prepare_prefilter(tile, threshold))))


def _prepare_prefilter(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, float]:
    """Return the L2-normalized codes and a lower bound on the cosine similarity of linked vectors' codes.

    Rounding moves a code by at most half the diagonal of a unit cube, which bounds its angular error.
    """
    codes = _quantized_matrix(tile)
    norms = np.linalg.norm(codes, axis=1, keepdims=True)
    max_error_sine = math.sqrt(codes.shape[1]) / 2 / norms.min()
    max_angle = math.acos(threshold) + 2 * math.asin(min(max_error_sine, 1))
    return codes / norms, math.cos(min(max_angle, math.pi)) - 1e-9


def _verify_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count for this tile and the smallest id in its tile-local component."""
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    edges = _links(tile, _l2_normalize(_vector_matrix(tile)), threshold)
    counts = np.bincount(edges.ravel(), minlength=len(ids))
    roots = find_component_roots(edges, len(ids))
    return pa.table({"vec_id": ids, "n_links": counts, "lower_id": ids[roots]}).filter(
        counts > 0
    )


def _links(
    tile: pa.RecordBatch | pa.Table, unit_vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a 2 x N array of row indices for the pairs that meet the threshold and are counted in this tile."""
    rows, columns, links = _find_similar_pairs(tile, unit_vectors, threshold)
    memberships = tile.select(["clique", "earlier"])
    _mask_duplicate_pairs(links, memberships.take(rows), memberships.take(columns))
    linked_rows, linked_columns = np.nonzero(links)
    return np.stack([rows[linked_rows], columns[linked_columns]])


def _find_similar_pairs(
    tile: pa.RecordBatch | pa.Table, unit_vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the row indices in each block that have a match in the other, and their boolean adjacency matrix."""
    blocks = tile["block"].to_numpy()
    rows, columns = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("row_block", "column_block")
    )
    links = unit_vectors[rows] @ unit_vectors[columns].T >= threshold
    if np.array_equal(rows, columns):
        links = np.triu(links, 1)
    row_mask = links.any(axis=1)
    column_mask = links.any(axis=0)
    return rows[row_mask], columns[column_mask], links[row_mask][:, column_mask]


def _mask_duplicate_pairs(
    links: np.ndarray,
    rows: pa.RecordBatch | pa.Table,
    columns: pa.RecordBatch | pa.Table,
) -> None:
    """Clear, in place, the pairs that share a clique or an earlier leaf, to avoid double counting."""

    def index_by_group(side: pa.Table) -> dict[tuple[str, int], list[int]]:
        members = defaultdict(list)
        for index, (clique, leaves) in enumerate(
            zip(side["clique"].to_pylist(), side["earlier"].to_pylist())
        ):
            if clique is not None:
                members["clique", clique].append(index)
            for leaf in leaves:
                members["leaf", leaf].append(index)
        return members

    row_groups = index_by_group(rows)
    column_groups = index_by_group(columns)
    for group in row_groups.keys() & column_groups.keys():
        links[np.ix_(row_groups[group], column_groups[group])] = False


def _split_batches_by_column(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has a single distinct value in ``column``."""
    for batch in batches:
        for value in pc.unique(batch[column]):
            yield batch.filter(pc.equal(batch[column], value))


def _vector_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return flat(batch["vector"]).reshape(len(batch), -1)


def _quantized_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        string_buffers(batch["code"])[0]
        .view(np.int8)
        .reshape(len(batch), -1)
        .astype(np.float64)
    )


def _mean_vector() -> Column:
    return vector_to_array(Summarizer.mean(array_to_vector(F.col("vector"))))


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (sum, product) -> sum + product)"
