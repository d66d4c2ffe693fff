"""Transform documents for fill-in-the-middle (FIM) training, and restore the original text.

Each text is split at two random token boundaries, and its middle is moved to the end. See Bavarian et al., "Efficient
training of language models to fill in the middle" (2022).

Unlike ``re``, the ``regex`` library captures every repetition of a group. A single match of ``(token)*`` over the
whole text therefore gives the token count and every token's end offset, so each split point is one lookup. The UDF
returns only these three integers; sampling, splitting and restoring are Spark expressions. No shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.sql import literal
from leadloom.session import pickle_by_value

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
WORD_TOKEN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


@dataclass(frozen=True)
class Sentinels:
    """Markers that start the three segments. They must not overlap, or a false match could span a segment boundary."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        for marker in markers:
            suffixes = [marker[start:] for start in range(1, len(marker))]
            is_substring = sum(marker in other for other in markers) > 1
            if is_substring or any(
                other.startswith(suffix) for other in markers for suffix in suffixes
            ):
                raise ValueError(
                    f"the sentinel {marker!r} could overlap another or itself"
                )


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    seed: int = 42,
    fim_percent: int = 50,
    suffix_first_percent: int = 80,
    token: str = WORD_TOKEN,
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> DataFrame:
    """Return ``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``doc_id, text``.

    ``n`` is the number of matches of the ``token`` pattern, which must tokenize any text without gaps. The split points
    and ``form`` are derived from the SHA-256 of the seed and id, so they do not depend on partitioning, retries or
    other rows. ``output`` is prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``), each preceded by
    its sentinel. Lengths are in code points. A ``plain`` document is unchanged and has null lengths.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Equal split points give an
    empty middle. A null id hashes like an empty string, duplicate rows give duplicate results, and empty input gives
    empty output. Other columns are ignored. Texts are never truncated; matching temporarily uses about 60 bytes per
    token.
    """
    digest = f"sha2(concat({literal(f'{seed}:')}, coalesce(string(doc_id), '')), 256)"
    draws = ", ".join(
        f"bigint(conv(substring(digest, {start}, 8), 16, 10))"
        for start in (1, 9, 17, 25)
    )
    contains_sentinel = " OR ".join(
        f"contains(text, {literal(marker)})" for marker in astuple(sentinels)
    )
    form = f"""CASE
        WHEN text = '' OR draws[2] % 100 >= {fim_percent} OR {contains_sentinel} THEN '{PLAIN}'
        WHEN draws[3] % 100 < {suffix_first_percent} THEN '{SUFFIX_FIRST}'
        ELSE '{PREFIX_FIRST}' END"""
    prefix = f"{literal(sentinels.prefix)}, left(text, cuts.first)"
    middle = f"{literal(sentinels.middle)}, substring(text, cuts.first + 1, cuts.second - cuts.first)"
    suffix = f"{literal(sentinels.suffix)}, substring(text, cuts.second + 1)"
    output = f"""CASE form
        WHEN '{PREFIX_FIRST}' THEN concat({prefix}, {suffix}, {middle})
        WHEN '{SUFFIX_FIRST}' THEN concat({suffix}, {prefix}, {middle})
        ELSE text END"""
    return (
        docs.selectExpr(
            "doc_id",
            "make_valid_utf8(coalesce(text, '')) AS text",
            f"{digest} AS digest",
        )
        .selectExpr("doc_id", "text", f"array({draws}) AS draws")
        .withColumns({"cuts": _compute_split_points(token), "form": F.expr(form)})
        .selectExpr(
            "doc_id",
            "bigint(cuts.n) AS n",
            "form",
            f"IF(form = '{PLAIN}', NULL, bigint(cuts.first)) AS prefix_chars",
            f"IF(form = '{PLAIN}', NULL, bigint(cuts.second - cuts.first)) AS middle_chars",
            f"{output} AS output",
        )
    )


def restore_original_text(
    examples: DataFrame, sentinels: Sentinels = DEFAULT_SENTINELS
) -> DataFrame:
    """Rebuild the original ``text`` from only ``output`` and ``form``. The result is null if a sentinel is missing."""
    sentinel_pattern = "|".join(
        "".join(rf"\x{{{ord(char):x}}}" for char in marker)
        for marker in astuple(sentinels)
    )
    parts = f"split(output, {literal(sentinel_pattern)}, 4)"
    joined = f"""IF(form = '{PREFIX_FIRST}', concat(get(part, 1), get(part, 3), get(part, 2)),
                                             concat(get(part, 2), get(part, 3), get(part, 1)))"""
    original = (
        f"IF(form = '{PLAIN}', output, transform(array({parts}), part -> {joined})[0])"
    )
    return examples.withColumn("text", F.expr(original))


def _compute_split_points(token: str) -> Column:
    """Return the token count ``n`` of ``text`` and the ``first`` and ``second`` split offsets, chosen by ``draws``."""
    # The atomic group and possessive quantifier disable backtracking, so the match stores only the captures.
    pattern = regex.compile(f"((?>{token}))*+")
    result_type = pa.struct(dict.fromkeys(["n", "first", "second"], pa.int32()))

    def find_splits(text: str, draw_a: int, draw_b: int) -> tuple[int, int, int]:
        match = pattern.fullmatch(text)
        if match is None:
            raise ValueError(f"the token pattern {token!r} does not cover every text")
        token_ends = match.ends(1)
        first, second = sorted(
            [draw_a % (len(token_ends) + 1), draw_b % (len(token_ends) + 1)]
        )
        return (
            len(token_ends),
            first and token_ends[first - 1],
            second and token_ends[second - 1],
        )

    def find_batch_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, draws_a, draws_b in batches:
            yield pa.array(
                map(
                    find_splits,
                    (text.as_py() for text in texts),
                    draws_a.to_pylist(),
                    draws_b.to_pylist(),
                ),
                result_type,
            )

    draws = F.col("draws")
    return F.arrow_udf(
        pickle_by_value(find_batch_splits), "STRUCT<n: INT, first: INT, second: INT>"
    )("text", draws[0], draws[1])
