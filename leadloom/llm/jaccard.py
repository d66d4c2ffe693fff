"""Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are ordered globally, rarest first. Two sets that overlap in ``t`` shingles then share at least
``m`` among the first ``size - t + m`` of each. An inverted index finds candidate pairs with at least one match.
``m`` is chosen per document: a longer prefix costs more to compare, but prunes more candidates before the
full sets are fetched and verified. See Wang, Li and Feng, "Can we beat the prefix filtering?" (2012).
The filters produce no false negatives.

Text is split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the shingle width forms
a single shingle. Null or blank text has no shingles and matches nothing. Rows are deduplicated with
``deduplicate_by_id``, and null ids are excluded. Empty input gives empty output, and other columns are ignored.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from leadloom.functions.sql import aliased_columns
from leadloom.llm.rows import deduplicate_by_id, exclude_few_ids
from leadloom.llm.shingles import shingle_profiles
from leadloom.operators.components import find_connected_components
from leadloom.operators.joins import null_safe_join
from leadloom.session import checkpoint_to_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The other fields only affect performance. ``max_matches`` is the upper bound on ``m``. A shingle that occurs in
    at least ``common_from`` documents is counted across multiple tasks, and its index entries are salted into
    buckets (tiles) of about ``entries_per_tile`` to limit skew.
    """

    threshold: float = 0.8
    width: int = 5
    max_matches: int = 8
    common_from: int = 1000
    entries_per_tile: int = 100

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.max_matches, self.entries_per_tile) < 1
        ):
            raise ValueError(
                f"the threshold lies above 0 and up to 1, and the counts are positive: {self}"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum overlap between a set of this size and any similar set."""
        return _ceil_fraction(self._ratio, size)

    def needed_overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap at which two sets of these sizes meet the threshold."""
        return _ceil_fraction(self._ratio / (1 + self._ratio), f"{size} + {other_size}")


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The pairs are ``doc_id, other_id, overlap, jaccard``, with each set represented by its smallest id. The mapping
    is ``doc_id, n_shingles, representative``. A cluster of n near-duplicates produces n^2 / 2 pairs, so use
    ``find_near_duplicate_clusters`` if only the clusters are needed.
    """
    members, profiles = _indexed(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id"), config
    )
    entries = _build_inverted_index(profiles, config).selectExpr(
        "*", "doc_id AS class_id"
    )
    return (
        _verify_candidates(
            _cross_cluster_candidates(entries, config), profiles, config
        ),
        members,
    )


def find_near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, identifying each connected component by its smallest id."""
    return _compute_clusters(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id"), config
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate cluster. Rows with a null id are kept."""
    docs = deduplicate_by_id(docs, "doc_id")
    return exclude_few_ids(
        docs, _compute_clusters(docs, config).filter("doc_id != component_id"), "doc_id"
    )


def _compute_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the similarity graph's connected components without enumerating all pairs within large clusters.

    The first pass verifies each document against the most typical document indexed under each of its prefix shingles,
    which connects large clusters in linear time. The second pass verifies the candidate pairs not yet connected.
    """
    members, profiles = _indexed(docs, config)
    entries = _build_inverted_index(profiles, config)
    edge_columns = ["other_id AS id", "doc_id AS lower_id"]

    hubs = entries.groupBy("bundle").agg(
        *aliased_columns(other="max_by(entry, struct(typicality, doc_id))")
    )
    hub_candidates = null_safe_join(entries, hubs, ["bundle"]).filter(
        "doc_id != other.doc_id"
    )
    initial_components = find_connected_components(
        _verify_candidates(hub_candidates, profiles, config).selectExpr(*edge_columns)
    )

    clustered_entries = checkpoint_to_parquet(
        _build_inverted_index(
            _with_cluster_id(profiles, "doc_id", initial_components), config, "class_id"
        )
    )
    cross_cluster_pairs = _verify_candidates(
        _cross_cluster_candidates(clustered_entries, config), profiles, config
    )
    components = find_connected_components(
        initial_components.union(cross_cluster_pairs.selectExpr(*edge_columns))
    )
    labelled = _with_cluster_id(members, "representative", components)
    return labelled.selectExpr("doc_id", "n_shingles", "class_id AS component_id")


def _with_cluster_id(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    joined = df.join(
        components.selectExpr(f"id AS {id_col}", "lower_id"), id_col, "left"
    )
    return joined.selectExpr(*df.columns, f"coalesce(lower_id, {id_col}) AS class_id")


def _indexed(docs: DataFrame, config: SimilarityConfig) -> tuple[DataFrame, DataFrame]:
    """Return each document with its shingle set's representative, and the profiles of sets that could have a match."""
    docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "text"
    )
    shingle_sets, shared_shingles = shingle_profiles(
        docs, config.width, config.common_from
    )
    digest_counts = (
        shingle_sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(*aliased_columns(first_id="min(doc_id)", copies="count(*)"))
    )
    members = checkpoint_to_parquet(
        null_safe_join(
            shingle_sets, digest_counts.filter("copies > 1"), ["digest"], "left"
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS representative"
        )
    )
    representatives = shared_shingles.join(
        members.filter("doc_id = representative"), "doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles AS size",
        "n_shingles - element_at(bundles, -1).before - element_at(bundles, -1).weight AS unshared",
        "bundles",
    )
    # Shingles unique to a document sort first. If they fill its prefix, it cannot match any other document.
    matchable = representatives.filter(
        f"size - unshared >= {config.least_overlap('size')}"
    )
    typicality = "aggregate(bundles, 0D, (sum, each) -> sum + each.weight * ln(each.holders)) / size"
    profiles = matchable.selectExpr(
        "*", f"{_optimal_match_count(config)} AS matches", f"{typicality} AS typicality"
    )
    return members, checkpoint_to_parquet(profiles)


def _optimal_match_count(config: SimilarityConfig) -> str:
    """Return SQL for the match count ``m`` that minimizes a document's prefix filtering and verification cost.

    Both costs are proportional to the number of bundles compared. Each document containing a bundle gets one match
    per shingle of that bundle in the prefix. The number of candidates that pass the filter is at most the sum of
    these matches, capped at ``m`` per bundle, divided by ``m``.
    """
    min_overlap = config.least_overlap("size")

    def sum_over_prefix(matches: str, template: str) -> str:
        weight = f"least(each.weight, size - {min_overlap} + {matches} - unshared - each.before)"
        return f"aggregate(bundles, 0D, (sum, each) -> sum + IF({weight} > 0, {template.format(weight=weight)}, 0))"

    max_passing = sum_over_prefix("m", "(each.holders - 1) * least({weight}, m) / m")
    cost = (
        f"met * {sum_over_prefix('m', '1')} + least(met, {max_passing}) * size(bundles)"
    )
    costs = f"transform(sequence(1L, least({config.max_matches}, {min_overlap})), m -> struct({cost} AS cost, m AS m))"
    return f"transform(array({sum_over_prefix('1', 'each.holders - 1')}), met -> array_min({costs}).m)[0]"


def _prefix_bundles(config: SimilarityConfig, matches: str) -> str:
    """Return SQL for the prefix bundles at a match count. ``remaining`` counts the shingles from each bundle onward."""
    with_remaining = "transform(bundles, each -> struct(each.bundle, each.weight, size - unshared - each.before AS remaining))"
    return f"filter({with_remaining}, each -> each.remaining + {matches} > {config.least_overlap('size')})"


def _build_inverted_index(
    profiles: DataFrame, config: SimilarityConfig, *extra_cols: str
) -> DataFrame:
    """Build the inverted index, with one row per document and bundle that could be its first match in a pair."""
    return profiles.selectExpr(
        "*", f"inline({_prefix_bundles(config, '1')})"
    ).selectExpr(
        "bundle",
        "doc_id",
        "typicality",
        "struct(doc_id, size, remaining) AS entry",
        *extra_cols,
    )


def _cross_cluster_candidates(
    entries: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each ``entry`` once with every ``other`` entry of the same bundle that is in a different cluster.

    Each bundle's posting list is salted into tiles. Only entries outside its largest cluster are replicated to all
    tiles, so that cluster is never joined with itself. Entries with too few remaining shingles to match even the
    smallest set in the list are pruned, which removes the more distant variants of a heavily duplicated text.
    """
    cluster_stats = entries.groupBy("bundle", "class_id").agg(
        *aliased_columns(count="count(*)", smallest="min(entry.size)")
    )
    bundle_stats = cluster_stats.groupBy("bundle").agg(
        *aliased_columns(
            classes="count(*)",
            smallest="min(smallest)",
            largest="max_by(class_id, struct(count, class_id))",
            tiles=f"ceil(sum(count) / {config.entries_per_tile})",
        )
    )
    can_match = f"entry.remaining >= {config.needed_overlap('entry.size', 'smallest')}"
    eligible_entries = checkpoint_to_parquet(
        null_safe_join(entries, bundle_stats.filter("classes > 1"), ["bundle"]).filter(
            can_match
        )
    )
    salted = eligible_entries.selectExpr(
        "bundle",
        "pmod(xxhash64(doc_id), tiles) AS tile",
        "entry",
        "class_id",
        "largest",
    )
    replicated = eligible_entries.filter("class_id != largest").selectExpr(
        "bundle",
        "explode(sequence(0, tiles - 1)) AS tile",
        "entry AS other",
        "class_id AS other_class",
    )
    return salted.join(replicated, ["bundle", "tile"]).filter(
        "class_id = largest OR class_id < other_class"
    )


def _verify_candidates(
    candidates: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Apply the positional and prefix filters to candidate pairs, then verify the rest by exact set overlap.

    The number of prefix matches required of a pair is the smaller of its two documents' match counts.
    """
    positional_filter = f"least(entry.remaining, other.remaining) >= {config.needed_overlap('entry.size', 'other.size')}"
    pairs = candidates.filter(positional_filter).selectExpr(
        "least(entry.doc_id, other.doc_id) AS doc_id",
        "greatest(entry.doc_id, other.doc_id) AS other_id",
    )
    min_overlap = config.needed_overlap("one.size", "other.size")
    min_matches = "least(one.matches, other.matches)"
    prefix_weight = f"greatest(least(a.weight, least(a.remaining, b.remaining) + {min_matches} - {min_overlap}), 0)"
    prefix_overlaps = _sum_over_shared_bundles(
        pairs.distinct(), profiles, _prefix_bundles(config, "matches"), prefix_weight
    )
    overlaps = _sum_over_shared_bundles(
        prefix_overlaps.filter(f"total >= {min_matches}"),
        profiles,
        "bundles",
        "a.weight",
    )
    return overlaps.filter(f"total >= {min_overlap}").selectExpr(
        "doc_id",
        "other_id",
        "total AS overlap",
        "total / (one.size + other.size - total) AS jaccard",
    )


def _sum_over_shared_bundles(
    pairs: DataFrame, profiles: DataFrame, bundles_expr: str, value_expr: str
) -> DataFrame:
    """Sum ``value_expr`` over shared bundles as ``total``. ``a`` is the bundle in ``one``, ``b`` in ``other``."""
    bundle_map = f"map_from_entries(transform({bundles_expr}, each -> struct(each.bundle, each)))"
    profile_lookup = profiles.selectExpr(
        "doc_id", f"struct(size, matches, {bundle_map} AS bundles) AS one"
    )
    values = f"map_zip_with(one.bundles, other.bundles, (bundle, a, b) -> IF(a.bundle = b.bundle, {value_expr}, 0))"
    total = f"aggregate(map_values({values}), 0L, (sum, value) -> sum + value)"
    joined = (
        pairs.select("doc_id", "other_id")
        .join(profile_lookup, "doc_id")
        .join(profile_lookup.toDF("other_id", "other"), "other_id")
    )
    # Wrap the total in explode() so it is computed once, not pushed into the join condition and evaluated again.
    return joined.selectExpr("*", f"explode(array({total})) AS total")


def _ceil_fraction(factor: Fraction, count: str) -> str:
    """Return SQL for ``ceil(factor * count)``, using integer arithmetic so pairs exactly at the threshold are kept."""
    return f"((({count}) * {factor.numerator} + {factor.denominator - 1}) DIV {factor.denominator})"
