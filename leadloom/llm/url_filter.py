"""Filter URLs with allow and block rules, falling back to host scores from the link graph.

Trust propagates from trusted hosts along their outgoing links using personalised PageRank, as in Gyongyi et al.,
"Combating web spam with TrustRank" (2004). Distrust propagates backwards, from blocked hosts to those linking to them.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadloom.functions.sql import literal, aliased_columns
from leadloom.llm import urls
from leadloom.operators.joins import null_safe_join
from leadloom.session import LoopState, checkpoint_to_parquet

# Hostname keywords that indicate gambling, adult, pharmacy, spam and advertising sites.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "xxx",
)

_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_STEPS_PER_JOB = 5


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust propagation and host blocking.

    Each host propagates a ``damping`` fraction of its score. Iteration stops once the residual is at most
    ``tolerance`` of the total score. Scores are relative to a seed score of 1. A host is blocked if its distrust is
    at least ``min_distrust`` and exceeds ``distrust_ratio`` times its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.02
    min_distrust: float = 0.1
    distrust_ratio: float = 1.2

    def __post_init__(self) -> None:
        if not (0 < self.damping < 1 and 0 < self.tolerance < 1):
            raise ValueError(f"damping and tolerance lie between 0 and 1: {self}")


DEFAULT_PROPAGATION_CONFIG = PropagationConfig()


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the ``source`` and ``target`` hosts of absolute links from ``url, html`` rows, with ``weight`` 1."""
    targets = (
        f"array_distinct(regexp_extract_all(html, {literal(_LINK_HOST_PATTERN)}, 1))"
    )
    links = pages.selectExpr(
        f"{urls.host('url')} AS source", f"explode({targets}) AS target"
    )
    return links.selectExpr(
        "source", f"{urls.ascii_lower('target')} AS target", "1D AS weight"
    )


def infer_duplicate_title_links(pages: DataFrame, prior_titles: int = 10) -> DataFrame:
    """Infer implicit links from each host to the hosts that published its titles first, by ``page_id``.

    Republishing a host's content counts as an endorsement, like a link. The ``weight`` is the fraction of the source's
    titles copied from the target. One match is discounted as coincidence and ``prior_titles`` is added to the
    denominator as smoothing, so the weight approaches 1 only for a large host that copies nearly everything.
    """
    title_hash = (
        "xxhash64(nullif(regexp_extract(html, '(?i)<title>([^<]*)', 1), '')) AS title"
    )
    page_titles = pages.selectExpr(
        "page_id", f"{urls.host('url')} AS source", title_hash
    )
    titles = page_titles.groupBy("source", "title").agg(
        *aliased_columns(first_page="min(page_id)")
    )
    titles = checkpoint_to_parquet(titles).filter("title != xxhash64(NULL)")
    originals = titles.groupBy("title").agg(
        *aliased_columns(target="min(struct(first_page, source)).source")
    )
    copy_counts = (
        null_safe_join(titles, originals, ["title"])
        .groupBy("source", "target")
        .agg(*aliased_columns(copies="count(*)"))
    )
    with_totals = null_safe_join(
        copy_counts.filter("copies > 1"), titles.groupBy("source").count(), ["source"]
    )
    return with_totals.selectExpr(
        "source", "target", f"(copies - 1) / (count + {prior_titles}) AS weight"
    )


def filter_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: DataFrame,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    propagation: PropagationConfig = DEFAULT_PROPAGATION_CONFIG,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, trust, distrust`` for every ``page_id, url`` row.

    The verdict comes from ``apply_rules`` if a rule matches, and otherwise from the host's scores propagated over
    ``links``. A host's seed trust is the fraction of its pages allowed by rules. It becomes a distrust seed instead if
    a rule blocks the whole host, rather than a path on it, or if its name contains one of the ``suspect_words``.
    Sufficient trust overrides a suspect name.

    A URL that is null or has no ``://`` gets an empty host and zero scores, and is allowed like any unknown host.
    Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    rule_results = checkpoint_to_parquet(apply_rules(pages, rules))
    suspect_pattern = "|".join(map(re.escape, suspect_words)) or "(?!)"
    is_suspect = f"host RLIKE {literal(f'(?<![a-z])({suspect_pattern})(?![a-z])')}"
    is_distrust_seed = (
        f"{is_suspect} OR count_if(verdict = 'block' AND rule RLIKE '^[^/]*/?$') > 0"
    )
    seed_columns = aliased_columns(
        trust=f"IF({is_distrust_seed}, 0, count_if(verdict = 'allow') / count(*))",
        distrust=f"IF({is_distrust_seed}, 1, 0)",
    )
    scores = propagate_trust(
        links,
        rule_results.filter("host != ''").groupBy("host").agg(*seed_columns),
        propagation,
    )
    is_blocked = f"distrust >= {propagation.min_distrust} AND distrust > {propagation.distrust_ratio} * trust"
    scored = null_safe_join(rule_results, scores, ["host"], "left").fillna(
        0, ["trust", "distrust"]
    )
    verdict = f"coalesce(verdict, IF({is_blocked}, 'block', 'allow')) AS verdict"
    return scored.selectExpr(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's ``page_id, host, path`` with the matching ``rule`` and ``verdict``, or nulls if none matches.

    ``rules`` has a ``host``, a ``path`` (null matches any path) and a ``verdict`` of allow or block; invalid rows are
    ignored. A rule matches by path prefix on its host and all subdomains. The longest match wins, and block wins
    ties. Rules are joined on host suffixes, so this scales to millions of them.
    """
    valid_rules = rules.filter(
        "host != '' AND verdict IN ('allow', 'block')"
    ).selectExpr(
        f"{urls.ascii_lower('host')} AS domain",
        "coalesce(path, '') AS prefix",
        "verdict",
    )
    max_depth = (
        valid_rules.agg(
            *aliased_columns(depth="coalesce(max(size(split(domain, '[.]'))), 1)")
        )
        .first()
        .depth
    )
    url_parts = pages.selectExpr(
        "page_id", f"{urls.host('url')} AS host", f"{urls.path('url')} AS path"
    )
    suffixes = f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    domains = url_parts.selectExpr("host", "path", f"explode({suffixes}) AS domain")
    matches = domains.join(valid_rules, "domain").filter("startswith(path, prefix)")
    longest_matches = matches.groupBy("host", "path").agg(
        *aliased_columns(
            best="max(struct(length(domain || prefix), verdict, domain || prefix AS rule))"
        )
    )
    joined = null_safe_join(url_parts, longest_matches, ["host", "path"], "left")
    return joined.selectExpr(
        *url_parts.columns, "best.rule AS rule", "best.verdict AS verdict"
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = DEFAULT_PROPAGATION_CONFIG,
) -> DataFrame:
    """Propagate ``trust`` and ``distrust`` from the seed hosts, and return both for every reached ``host``.

    A host's score is its seed score plus the damped scores of its neighbours, each split across their edges by
    ``weight`` (1 if the column is missing). This is personalised PageRank up to a constant factor. If a host's edge
    weights sum to less than 1, only that fraction is propagated. Duplicate edges keep the maximum weight. Self-loops
    and edges with an empty or null endpoint are dropped.
    """
    grouped_links = links.filter(
        "source != '' AND target != '' AND source != target"
    ).groupBy("source", "target")
    edges = grouped_links.agg(
        *aliased_columns(
            weight="max(weight)" if "weight" in links.columns else "max(1)"
        )
    ).filter("weight > 0")
    stack_expr = "stack(2, true, source, target, false, target, source) AS (is_trust, host, receiver)"
    bidirectional_edges = edges.selectExpr(stack_expr, "weight")
    node_key = ["is_trust", "host"]
    transitions = checkpoint_to_parquet(
        null_safe_join(
            bidirectional_edges,
            bidirectional_edges.groupBy(*node_key).agg(
                *aliased_columns(total="sum(weight)")
            ),
            node_key,
        ).selectExpr(
            *node_key,
            "receiver",
            f"{propagation.damping}D * weight / greatest(total, 1) AS share",
        )
    )
    unpivoted_seeds = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (is_trust, score)",
    )
    scores = seed_scores = checkpoint_to_parquet(
        unpivoted_seeds.filter("score > 0").select(*node_key, "score")
    )

    max_steps = math.log(propagation.tolerance) / math.log(propagation.damping)
    total = _total_score(seed_scores)
    state = LoopState()
    for _ in range(math.ceil(max_steps / _STEPS_PER_JOB)):
        for _ in range(_STEPS_PER_JOB):
            contributions = null_safe_join(transitions, scores, node_key).selectExpr(
                "is_trust", "receiver", "score * share"
            )
            scores = (
                seed_scores.union(contributions)
                .groupBy(*node_key)
                .agg(*aliased_columns(score="sum(score)"))
            )
        scores = state.save(scores)
        # Scores only increase, and each job adds at most `decay` times the previous gain, which bounds the residual.
        previous_total = total
        total = _total_score(scores)
        decay = propagation.damping**_STEPS_PER_JOB
        if (total - previous_total) * decay / (
            1 - decay
        ) <= propagation.tolerance * total:
            break
    return scores.groupBy("host").agg(
        *aliased_columns(
            trust="round(sum(IF(is_trust, score, 0)), 9)",
            distrust="round(sum(IF(is_trust, 0, score)), 9)",
        )
    )


def _total_score(scores: DataFrame) -> float:
    return scores.agg(*aliased_columns(total="coalesce(sum(score), 0)")).first().total
