"""Extract a page's main text as the maximum-scoring subsequence of its tags and words.

Words have positive scores and tags negative ones, based on how often tokens with the same feature appear in the
main text of labelled pages. A single scan finds the span with the highest sum. See Pasternack and Roth,
"Extracting article text from the web with maximum subsequence segmentation" (2009).

Menus, headers, footers, sidebars and comments are all included in the scan, which determines the text boundaries.
Only two things are removed beforehand: non-content elements (scripts, forms, hidden elements and declared ads), and
declared boilerplate between two paragraphs, which a contiguous span could not exclude.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.sql import aliased_columns
from leadloom.llm.html_layout import (
    CORE,
    FURNITURE,
    INERT,
    LINK_LIST,
    REST,
    TITLE,
    Layout,
)
from leadloom.llm.html_tokens import BLOCK_TAGS, Page, Token
from leadloom.session import pickle_by_value

# A token's region, kind ("tag", "word" or "link"), hint, and tag or block name.
# Each comes from a fixed vocabulary, which bounds the cardinality at tens of thousands of features.
Feature = tuple[str, str, str, str]
# Maps each feature to (token count inside the main text, total token count).
FeatureCounts = Mapping[Feature, tuple[int, int]]

# Prior probability that a token in each region is main text, and the prior's weight as a pseudocount.
_PRIOR = {CORE: 0.99, TITLE: 0.95, REST: 0.05, FURNITURE: 0.001}
_PRIOR_TOKENS = 20
# Multipliers applied to the prior for tokens with a boilerplate hint word and for tokens in a link list.
_HINTED, _IN_LINK_LIST = 0.6, 0.3

# Score of one word with probability 0.5. If no span scores higher, the page has no main text.
_LIKELY_WORD_SCORE = math.log(2)

_KNOWN_TAGS = BLOCK_TAGS | frozenset(
    "a b br code em i img small span strong sub sup time u".split()
)
_VALID_HTML_EXPR = "make_valid_utf8(html) AS html"


class TokenWeights(dict):
    """Lazily computed mapping from a feature to the score of one tag or word.

    Given the probability ``p`` of being inside the main text, a word scores ``-log(1 - p)`` and a tag ``log(p)``.
    Rare features are smoothed towards the estimate for all tokens with the same region, kind and hint, which is
    in turn smoothed towards a prior.
    """

    def __init__(self, counts: FeatureCounts):
        super().__init__()
        self._counts = counts

    def __missing__(self, feature: Feature) -> float:
        region, kind, hint, _ = feature
        backoff_counts = [
            counts for other, counts in self._counts.items() if other[:3] == feature[:3]
        ]
        prob = _PRIOR[region] * {"": 1, LINK_LIST: _IN_LINK_LIST}.get(hint, _HINTED)
        for inside, total in (
            map(sum, zip((0, 0), *backoff_counts)),
            self._counts.get(feature, (0, 0)),
        ):
            prob = (inside + _PRIOR_TOKENS * prob) / (total + _PRIOR_TOKENS)
        prob = min(max(prob, 1e-9), 0.999)
        self[feature] = math.log(prob) if kind == "tag" else -math.log(1 - prob)
        return self[feature]


def best_stretch(scores: Iterable[float], threshold: float = 0.0) -> slice:
    """Return the maximum-sum subarray (Kadane's algorithm), or an empty slice if no sum exceeds ``threshold``.

    Ties go to the first and shortest span.
    """
    best_span = slice(0, 0)
    best_sum = threshold
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
    return best_span


def main_text(html: str | None, weights: TokenWeights) -> str:
    layout = Layout(Page(html or ""))
    tokens = _select_tokens_to_scan(layout)
    scores = (weights[_token_feature(token, layout)] * _size(token) for token in tokens)
    return "\n\n".join(
        text
        for text, _ in _iter_text_blocks(
            tokens[best_stretch(scores, _LIKELY_WORD_SCORE)]
        )
    )


def extract_main_text(pages: DataFrame, counts: FeatureCounts) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row of ``page_id, url, html``, including duplicates.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated
    by a blank line. Line breaks count as whitespace. Null pages and pages without main text produce an empty string.
    Pages are processed in full, in linear time. Empty input produces empty output, and other columns are ignored.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = TokenWeights(counts)
        for batch in batches:
            yield pa.array(
                [main_text(html.as_py(), weights) for html in batch], pa.string()
            )

    text = F.arrow_udf(pickle_by_value(extract), "STRING")(F.expr(_VALID_HTML_EXPR))
    return pages.select("page_id", "url", text.alias("text")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def label_by_markup(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Label pages that have a single ``<article>`` with its text, returning ``html, main_text``.

    These weak labels substitute for manual annotation. At most ``max_pages`` distinct pages are sampled by hash.
    """

    def label(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article_text(html.as_py()) for html in batch], pa.string()
        )

    hashed = pages.filter("contains(html, '<article')").selectExpr(
        "html", "xxhash64(html) AS draw"
    )
    sampled_hashes = hashed.select("draw").distinct().orderBy("draw").limit(max_pages)
    sample = (
        hashed.join(F.broadcast(sampled_hashes), "draw")
        .selectExpr(_VALID_HTML_EXPR)
        .distinct()
    )
    return sample.select(
        "html", F.arrow_udf(pickle_by_value(label), "STRING")("html").alias("main_text")
    )


def count_features(labelled: DataFrame) -> FeatureCounts:
    """Compute the feature counts for ``TokenWeights`` from rows of ``html, main_text``.

    A page's main text spans from the first to the last block that matches a paragraph of ``main_text``.
    Rows with a null in either column are skipped.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, total = Counter(), Counter()
        for batch in batches:
            for page in batch.drop_null().to_pylist():
                for feature, size, is_inside in _labelled_tokens(
                    page["html"], page["main_text"]
                ):
                    inside[feature] += size * is_inside
                    total[feature] += size
        if total:
            rows = [
                {"feature": feature, "inside": inside[feature], "total": size}
                for feature, size in total.items()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    pages = labelled.selectExpr(_VALID_HTML_EXPR, "main_text")
    partial_counts = pages.mapInArrow(
        pickle_by_value(count_partition),
        "feature ARRAY<STRING>, inside BIGINT, total BIGINT",
    )
    feature_counts = partial_counts.groupBy("feature").agg(
        *aliased_columns(inside="sum(inside)", total="sum(total)")
    )
    return {
        tuple(row["feature"]): (row["inside"], row["total"])
        for row in feature_counts.toArrow().to_pylist()
    }


def _extract_article_text(html: str) -> str | None:
    layout = Layout(Page(html))
    if len(set(layout.articles) - {None}) != 1:
        return None
    tokens = [
        token
        for token in _select_tokens_to_scan(layout)
        if layout.articles[token.element.place]
    ]
    return "\n\n".join(text for text, _ in _iter_text_blocks(tokens))


def _labelled_tokens(html: str, text: str) -> Iterator[tuple[Feature, int, bool]]:
    """Yield each token's feature, its size and whether it is inside the main text."""
    layout = Layout(Page(html))
    tokens = _select_tokens_to_scan(layout)
    paragraphs = {_normalise_whitespace(paragraph) for paragraph in text.split("\n\n")}
    spans = [span for block, span in _iter_text_blocks(tokens) if block in paragraphs]
    main_text_range = (
        range(spans[0].start - 1, spans[-1].stop + 1) if spans else range(0)
    )
    for index, token in enumerate(tokens):
        yield _token_feature(token, layout), _size(token), index in main_text_range


def _select_tokens_to_scan(layout: Layout) -> list[Token]:
    """Return the tokens to scan, dropping non-content elements and boilerplate between content tokens.

    A removed block is replaced with a tag of the surrounding block so that adjacent texts are not merged.
    """
    regions = [layout.regions[token.element.place] for token in layout.page.tokens]
    content_indices = [
        index
        for index, token in enumerate(layout.page.tokens)
        if token.words and regions[index] in (TITLE, CORE)
    ]
    content_range = (
        range(content_indices[0], content_indices[-1]) if content_indices else range(0)
    )
    tokens = []
    for index, (token, region) in enumerate(zip(layout.page.tokens, regions)):
        if region != INERT and not (region == FURNITURE and index in content_range):
            tokens.append(token)
        elif _ends_block(token) and tokens and not _ends_block(tokens[-1]):
            tokens.append(Token(tokens[-1].element.block))
    return tokens


def _token_feature(token: Token, layout: Layout) -> Feature:
    element = token.element
    region = layout.regions[element.place]
    hint = layout.hints[element.place]
    if token.text is None:
        return (
            region,
            "tag",
            hint,
            element.name if element.name in _KNOWN_TAGS else "other",
        )
    return region, "link" if element.in_link else "word", hint, element.block.name


def _size(token: Token) -> int:
    return 1 if token.text is None else token.words


def _ends_block(token: Token) -> bool:
    return token.text is None and token.element.name in BLOCK_TAGS


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, range]]:
    """Yield each non-empty text between block tags, with its range of token indices."""
    start = 0
    for end in (
        *(index for index, token in enumerate(tokens) if _ends_block(token)),
        len(tokens),
    ):
        if end > start:
            fragments = (
                token.text or " " * (token.element.name == "br")
                for token in tokens[start:end]
            )
            if text := _normalise_whitespace("".join(fragments)):
                yield text, range(start, end)
        start = end + 1


def _normalise_whitespace(text: str) -> str:
    return " ".join(text.split())
