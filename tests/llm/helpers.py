"""Synthetic corpora and brute-force reference implementations."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "after block bundle bytes cell chunk class_id clique copies copy count depth dropped_id draw each host id keep_id "
    "key leaf lowered part path place rate rest row score shard size task tokens topic turns value vector verdict"
).split()


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    extra_columns = (
        f"'extra' AS `{name}`"
        for name in COLLIDING_COLUMN_NAMES
        if name not in struct.names
    )
    return spark.createDataFrame(arrow_table, struct).selectExpr("*", *extra_columns)


def generate_text(rng: random.Random, words: int) -> str:
    """Generate random sentences of synthetic words and stop words."""
    syllables = "an ble ed en er ha he in ing ly nd on or ou re sh st th ti wh".split()
    sampled_words = (
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in sampled_words)


def reference_connected_components(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component, using label propagation until convergence."""
    labels = {node: node for node in ids}
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
