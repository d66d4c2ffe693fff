"""Exact deduplication using polynomial fingerprints computed in chunks.

The fingerprint of ``n`` bytes is the sum of ``byte[i] * base^(n - 1 - i)`` modulo a prime. Each chunk
contributes its own fingerprint times ``base^(bytes after the chunk)``, so the chunks of a large document can
be hashed by any task in any order and combined with a sum. Fingerprints only identify candidates:
documents are treated as duplicates only after all their chunks have been compared.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadloom.functions.sql import aliased_columns
from leadloom.llm.rows import deduplicate_by_id, sifted, exclude_few_ids
from leadloom.operators.joins import null_safe_join
from leadloom.session import checkpoint_to_parquet, pickle_by_value

# (base, prime modulus) for each polynomial hash. Primes below 2^31 keep a chunk's sum within 64 bits.
POLYNOMIALS = ((911_382_323, 2_147_483_647), (972_663_749, 2_147_483_629))
_MAX_CHUNK_BYTES = 1 << 24


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = True,
    chunk_bytes: int = 32 << 10,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` per document, keeping the largest ``doc_id`` among duplicates.

    With ``fold_case``, ASCII letters are compared case-insensitively; nothing else is normalised. Null and empty
    texts are equal. Rows are deduplicated by id as in ``deduplicate_by_id``, and rows with a null id are dropped.
    Texts are compared in full, regardless of length. Empty input produces empty output, and other columns are ignored.
    """
    return _find_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id"),
        fold_case,
        chunk_bytes,
        polynomials,
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, chunk_bytes: int = 32 << 10
) -> DataFrame:
    """Drop the duplicates found by ``find_exact_duplicates``, preserving all columns and rows with a null id."""
    docs = deduplicate_by_id(docs, "doc_id")
    return exclude_few_ids(
        docs,
        _find_duplicate_groups(docs, fold_case, chunk_bytes, POLYNOMIALS).filter(
            "NOT kept"
        ),
        "doc_id",
    )


def compute_fingerprints(
    docs: DataFrame,
    fold_case: bool,
    chunk_bytes: int,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return a ``fingerprint`` array per distinct ``doc_id``: the byte length followed by each polynomial hash."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(
            f"a chunk holds 1 to {_MAX_CHUNK_BYTES} bytes, not {chunk_bytes}"
        )
    term_columns = [f"term_{index}" for index in range(len(polynomials))]

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.stack(
            [
                _descending_powers(base, prime, chunk_bytes)
                for base, prime in polynomials
            ]
        )
        for batch in batches:
            partial_hashes = np.empty((len(polynomials), len(batch)), np.int64)
            for row, (chunk, bytes_after) in enumerate(
                zip(_normalise_chunks(batch, fold_case), batch["after"].to_pylist())
            ):
                sums = powers[:, chunk_bytes - len(chunk) :] @ np.frombuffer(
                    chunk, np.uint8
                )
                for index, (base, prime) in enumerate(polynomials):
                    partial_hashes[index, row] = (
                        int(sums[index]) * pow(base, bytes_after, prime) % prime
                    )
            yield pa.record_batch(
                [batch["doc_id"], batch["n_bytes"], *partial_hashes],
                ["doc_id", "n_bytes", *term_columns],
            )

    docs = docs.select("doc_id", "text")
    is_multi_chunk = f"coalesce(octet_length(text), 0) > {chunk_bytes}"
    large_doc_chunks = _split_into_chunks(
        docs.filter(is_multi_chunk), chunk_bytes
    ).repartition("doc_id", "place")
    chunks = _split_into_chunks(
        docs.filter(f"NOT ({is_multi_chunk})"), chunk_bytes
    ).union(large_doc_chunks)
    schema = ", ".join(
        f"{column} BIGINT" for column in ["doc_id", "n_bytes", *term_columns]
    )
    hash_exprs = ", ".join(
        f"sum({term}) % {prime}" for term, (_, prime) in zip(term_columns, polynomials)
    )
    chunk_hashes = chunks.mapInArrow(pickle_by_value(hash_chunks), schema)
    return chunk_hashes.groupBy("doc_id").agg(
        *aliased_columns(fingerprint=f"array(max(n_bytes), {hash_exprs})")
    )


def _find_duplicate_groups(
    docs: DataFrame,
    fold_case: bool,
    chunk_bytes: int,
    polynomials: Sequence[tuple[int, int]],
) -> DataFrame:
    docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "text"
    )
    fingerprints = checkpoint_to_parquet(
        compute_fingerprints(docs, fold_case, chunk_bytes, polynomials)
    )
    groups = checkpoint_to_parquet(_assign_groups(fingerprints, "fingerprint"))
    candidate_ids = groups.filter("group_size > 1").select("doc_id", "keep_id")
    candidates = sifted(docs, candidate_ids, "doc_id")[0].join(candidate_ids, "doc_id")

    # Identical chunks are deduplicated map-side, so each task shuffles a chunk once regardless of group size.
    distinct_chunks = (
        _normalised_chunks(candidates, fold_case, chunk_bytes)
        .select("keep_id", "place", "chunk")
        .distinct()
    )
    collisions = checkpoint_to_parquet(
        distinct_chunks.groupBy("keep_id", "place")
        .count()
        .filter("count > 1")
        .select("keep_id")
    )
    if not collisions.isEmpty():
        chunks = _normalised_chunks(
            candidates.join(collisions, "keep_id", "left_semi"), fold_case, chunk_bytes
        )
        groups = groups.join(collisions, "keep_id", "left_anti").unionByName(
            _resolve_hash_collisions(checkpoint_to_parquet(chunks))
        )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def _assign_groups(docs: DataFrame, key: str) -> DataFrame:
    groups = docs.groupBy(key).agg(
        *aliased_columns(keep_id="max(doc_id)", group_size="count(*)")
    )
    return null_safe_join(docs, groups, [key]).select("doc_id", "keep_id", "group_size")


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Regroup documents with colliding fingerprints by their actual chunk content at each position."""
    join_keys = ["keep_id", "place", "chunk"]
    with_variants = null_safe_join(
        chunks,
        chunks.groupBy(*join_keys).agg(*aliased_columns(variant="max(doc_id)")),
        join_keys,
    )
    signatures = with_variants.groupBy("doc_id").agg(
        *aliased_columns(variants="sort_array(collect_list(struct(place, variant)))")
    )
    return _assign_groups(signatures, "variants")


def _split_into_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split the UTF-8 bytes of ``text`` into one row per ``chunk``, with at least one row per document.

    ``place`` is the chunk index and ``after`` is the number of bytes that follow the chunk.
    """
    other_columns = [column for column in docs.columns if column != "text"]
    offsets_expr = f"sequence(0, greatest(length(bytes) - 1, 0), {chunk_bytes})"
    encoded = docs.selectExpr(
        *other_columns, "CAST(coalesce(text, '') AS BINARY) AS bytes"
    )
    # Slice before exploding so that the full text is not copied into every chunk row.
    chunk_arrays = encoded.selectExpr(
        *other_columns,
        "CAST(length(bytes) AS BIGINT) AS n_bytes",
        f"transform({offsets_expr}, start -> substring(bytes, start + 1, {chunk_bytes})) AS chunks",
    )
    chunks = chunk_arrays.selectExpr(
        *other_columns, "n_bytes", "posexplode_outer(chunks) AS (place, chunk)"
    )
    return chunks.selectExpr(
        "*", f"n_bytes - place * {chunk_bytes}L - length(chunk) AS after"
    )


def _normalised_chunks(docs: DataFrame, fold_case: bool, chunk_bytes: int) -> DataFrame:
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                0,
                "chunk",
                pa.array(_normalise_chunks(batch, fold_case), batch["chunk"].type),
            )

    chunks = _split_into_chunks(docs, chunk_bytes).select(
        "chunk", "place", "doc_id", "keep_id"
    )
    return chunks.mapInArrow(
        pickle_by_value(normalise),
        "chunk BINARY, place INT, doc_id BIGINT, keep_id BIGINT",
    )


def _normalise_chunks(batch: pa.RecordBatch, fold_case: bool) -> list[bytes]:
    """Return the chunks as bytes, lowercasing ASCII letters if ``fold_case`` is set.

    ASCII bytes never occur inside a multi-byte UTF-8 character, so chunks can be lowercased independently.
    """
    return [
        chunk.lower() if fold_case else chunk for chunk in batch["chunk"].to_pylist()
    ]


def _descending_powers(base: int, prime: int, count: int) -> np.ndarray:
    """Return the powers of ``base`` modulo ``prime`` for exponents ``count - 1`` down to 0."""
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers * pow(base, len(powers), prime) % prime, powers]
        )
    return powers[-count:]
