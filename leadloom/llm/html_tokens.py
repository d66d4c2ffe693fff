"""Tokenize HTML, including malformed HTML, into tag and text tokens that reference their elements.

Parsing takes linear time in the page length and uses no recursion.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Void elements (no end tag), raw-text elements (content is not page text), and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)

# Open elements that each start tag implicitly closes. Every block-level tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is its nearest block-level ancestor or itself; ``place`` is its index in the page."""

    name: str
    attributes: str
    parent: "Element | None"
    place: int
    block: "Element | None" = None
    in_link: bool = False


class Token(NamedTuple):
    """A start or end tag of ``element`` if ``text`` is None, otherwise a decoded text node directly inside it."""

    element: Element
    text: str | None = None
    words: int = 0


class Page:
    """A parsed HTML page, with its ``elements`` (parents before children) and ``tokens`` in document order.

    Comments, scripts, styles and unmatched end tags are skipped.
    """

    def __init__(self, html: str):
        root = Element("html", "", None, 0)
        root.block = root
        self.elements = [root]
        self.tokens: list[Token] = []
        self._current = root
        self._open: Counter[str] = Counter()

        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            name = (markup["name"] or "").lower()
            if markup["end"]:
                self._end(name)
            elif name in _RAW_TEXT_END_PATTERNS and not markup["attributes"].endswith(
                "/"
            ):
                position = _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
            elif name:
                self._start(name, markup["attributes"])
        self._add_text(html[position:])

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            text = _decode_entities(raw_text)
            # Languages written without spaces would count as one word per paragraph, so also estimate from length.
            word_count = max(len(text.split()), len(text.strip()) // 12)
            self.tokens.append(Token(self._current, text, word_count))

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            implied_end_tags = _IMPLIED_END_TAGS.get(name, ())
            while (
                block := self._current.block
            ).name == "p" or block.name in implied_end_tags:
                self._end(block.name)
        elif name == "a":
            self._end(name)
        parent = self._current
        element = Element(name, attributes, parent, len(self.elements))
        element.block = element if name in BLOCK_TAGS else parent.block
        element.in_link = parent.in_link or (
            name == "a" and "href" in attributes.lower()
        )
        self.elements.append(element)
        self.tokens.append(Token(element))
        if name not in _VOID_TAGS and not (
            attributes.endswith("/") and name not in BLOCK_TAGS and name != "a"
        ):
            self._current = element
            self._open[name] += 1

    def _end(self, name: str) -> None:
        if name in ("br", "p") and not self._open[name]:
            self._start(name, "")
        while self._open[name]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.name] -= 1
            self.tokens.append(Token(closed))
            if closed.name == name:
                break


def _decode_entities(raw_text: str) -> str:
    """Decode HTML character references, replacing invalid numeric ones that exceed Python's integer digit limit."""
    try:
        return unescape(raw_text)
    except ValueError:
        return unescape(re.sub(r"&#\d{1000,};?", "\N{REPLACEMENT CHARACTER}", raw_text))
