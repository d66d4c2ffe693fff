"""Entity resolution for leads: duplicate detection and customer clustering."""

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.functions.sql import all_not_null, aliased_columns
from leadloom.functions.text import tidy
from leadloom.operators.components import find_connected_components
from leadloom.operators.groups import apply_by_group, running_min, running_sum
from leadloom.operators.joins import null_safe_join
from leadloom.operators.versions import ENTITY_KEY, latest_versions
from leadloom.run import Run
from leadloom.session import checkpoint

_PERSON_MATCH_KEY = ["project_id", "name", "born"]


def duplicate_leads(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find duplicates of earlier leads: same first name and birth date, and a last name within edit distance 1."""
    staging = Run(spark, data_dir, **options).read(schemas.LEADS_STAGING)
    return find_earlier_name_matches(
        latest_versions(staging, ["name", "last_name", "birthdate"])
    )


def find_earlier_name_matches(leads: DataFrame) -> DataFrame:
    """For each lead that matches lower-id leads, return the first match, its edit distance and the match count.

    A pairwise self-join is avoided because one placeholder person can account for a third of all leads.
    Instead, each last name and all of its single-character deletions serve as blocking keys, and running
    counts ordered by id within each block give the exact number of matches:

    * in a block with ``gap = 0``, a full name matches identical names and names one character longer,
      and a deletion variant matches full names;
    * in a block for a specific ``gap`` (deletion position), all names match because they can differ only
      at that position. Identical names share all such blocks, so they are subtracted once per character.
    """
    normalized_leads = leads.selectExpr(
        *ENTITY_KEY,
        f"{tidy('name')} AS name",
        "nullif(left(birthdate, 10), '') AS born",
        f"{tidy('last_name')} AS last_name",
    ).filter(all_not_null("name", "born", "last_name"))
    duplicate_keys = (
        normalized_leads.groupBy(*_PERSON_MATCH_KEY)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    candidates = checkpoint(
        null_safe_join(normalized_leads, duplicate_keys, _PERSON_MATCH_KEY, "left_semi")
    )

    # Hash long variants so that a very long name doesn't produce oversized rows.
    def hash_if_long(name_expr: str) -> str:
        return f"IF(length({name_expr}) < 64, {name_expr}, sha2({name_expr}, 256))"

    deletion_variants_expr = f"""transform(sequence(1, length(last_name)), gap -> {hash_if_long("overlay(last_name, '', gap, 1)")})"""
    blocking_keys_expr = f"""concat(
        array(struct({hash_if_long("last_name")} AS spelling, 0 AS gap, true AS is_whole)),
        transform(array_distinct(shortened), spelling -> struct(spelling AS spelling, 0 AS gap, false AS is_whole)),
        transform(shortened, (spelling, place) -> struct(spelling AS spelling, place + 1 AS gap, false AS is_whole)))"""
    with_blocking_keys = candidates.selectExpr(
        "*", f"{deletion_variants_expr} AS shortened"
    ).selectExpr(
        *_PERSON_MATCH_KEY,
        "id",
        "size(shortened) AS letters",
        f"inline({blocking_keys_expr})",
    )
    running_aggs = {
        "seen": running_sum("1"),
        "first_seen": running_min("id"),
        "wholes": running_sum("int(is_whole)"),
        "first_whole": running_min("IF(is_whole, id, NULL)"),
    }
    with_running_counts = apply_by_group(
        with_blocking_keys,
        [*_PERSON_MATCH_KEY, "spelling", "gap"],
        lambda df, groups: groups.scan(df, ["id"], **running_aggs),
    )
    match_count_expr = "CASE WHEN is_whole THEN seen - 1 - letters * (wholes - 1) WHEN gap = 0 THEN wholes ELSE seen - 1 END"
    return (
        with_running_counts.groupBy(*ENTITY_KEY)
        .agg(
            *aliased_columns(
                duplicate_of="min(IF(is_whole OR gap > 0, first_seen, first_whole))",
                first_equal="min(first_whole) FILTER (WHERE is_whole)",
                earlier_matches=f"sum({match_count_expr})",
            )
        )
        .filter("earlier_matches > 0")
        .selectExpr(
            *ENTITY_KEY,
            "duplicate_of",
            "IF(duplicate_of = first_equal, 0, 1) AS edits",
            "earlier_matches",
        )
    )


def customer_clusters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster each project's leads into customers, linking them transitively by shared contacts and companies."""
    staging = Run(spark, data_dir, **options).read(schemas.LEADS_STAGING)
    return cluster_leads(latest_versions(staging, ["contact_id", "company_id"]))


def cluster_leads(leads: DataFrame) -> DataFrame:
    """Assign each lead a ``cluster_id`` (the lowest id in its connected component) and a ``cluster_size``.

    Each lead links only to the lowest-id lead of its contact and of its company, so it adds at most two edges.
    """
    leads = checkpoint(leads)
    link_key = ["project_id", "kind", "value"]
    links = leads.selectExpr(
        *ENTITY_KEY, "posexplode(array(contact_id, company_id)) AS (kind, value)"
    ).filter("value != ''")
    min_ids = links.groupBy(*link_key).agg(*aliased_columns(lower_id="min(id)"))
    components = find_connected_components(
        null_safe_join(links, min_ids, link_key).filter("id > lower_id"), ["project_id"]
    )
    cluster_sizes = components.groupBy(
        "project_id", *aliased_columns(cluster_id="lower_id")
    ).agg(*aliased_columns(others="count(*)"))
    clustered_leads = leads.join(components, list(ENTITY_KEY), "left").selectExpr(
        *ENTITY_KEY, "coalesce(lower_id, id) AS cluster_id"
    )
    return null_safe_join(
        clustered_leads, cluster_sizes, ["project_id", "cluster_id"], "left"
    ).selectExpr(*ENTITY_KEY, "cluster_id", "coalesce(others, 0) + 1 AS cluster_size")
