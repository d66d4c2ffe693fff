"""Classify HTML elements into layout regions based on page structure."""

import re
from collections import Counter

from leadloom.llm.html_tokens import BLOCK_TAGS, Element, Page

# Page regions, in order: non-content elements, declared boilerplate, the main heading, the main content container,
# and everything else.
INERT = "inert"
FURNITURE = "furniture"
TITLE = "title"
CORE = "core"
REST = "rest"

# Hint for a block with high link density. Every other hint is one of the keywords below.
LINK_LIST = "links"

# Tags and class, id or role keywords that mark an element as not being part of the article.
_INERT_TAGS = frozenset("audio button canvas form object select svg video".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = frozenset(
    "alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer gdpr "
    "login masthead menu menubar modal nav navbar navigation newsletter pager pagination popup promo share sharing "
    "sidebar signup subscribe toolbar topbar widget".split()
).union(_ADVERT_WORDS, _COMMENT_WORDS)
# These indicate boilerplate only when the name contains no more specific word.
_AMBIGUOUS_WORDS = frozenset(
    "alert foot notice recommended related responses search side social sponsor".split()
)
_BOILERPLATE_HINT_WORDS = _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS
# These describe only an element's position or layout.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons col column container content form icons inline inner item "
    "items left links list main outer page panel post posts primary right secondary section site slot stories thread "
    "tools top unit wrap wrapper".split()
)
_HEADER_WORDS = frozenset(["head", "header"])
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])

# Modifier classes such as "has-sidebar" or "tag-social" describe an element without identifying its role.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | frozenset("blockquote dd dt figcaption li p pre".split())
_CONTAINERS = frozenset("article body html main section".split())
_TEXT_GROUPS = frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)


class Layout:
    """Structural classification of a page's elements.

    ``regions``, ``hints`` and ``articles`` are indexed by ``Element.place`` and hold each element's region, hint
    and outermost article.

    A hint is a weak boilerplate signal on a block or one of its ancestors: either a keyword, such as "related" in
    "related-work", or ``LINK_LIST``. Elements without a hint have an empty string.
    """

    def __init__(self, page: Page):
        self.page = page
        elements = page.elements
        self._words = [0] * len(elements)
        self._link_words = [0] * len(elements)
        for token in page.tokens:
            if token.words:
                self._words[token.element.place] += token.words
                self._link_words[token.element.place] += (
                    token.words * token.element.in_link
                )
        self._links = [int(element.name == "a") for element in elements]
        self._landmarks = [
            int(element.name in ("article", "h1", "main")) for element in elements
        ]
        for totals in (self._words, self._link_words, self._links, self._landmarks):
            for element in reversed(elements[1:]):
                totals[element.parent.place] += totals[element.place]

        self.articles: list[Element | None] = [None] * len(elements)
        self.regions = [REST] * len(elements)
        self.hints = [""] * len(elements)
        in_content = [False] * len(elements)
        for element in elements[1:]:
            index = element.place
            parent_index = element.parent.place
            in_content[index] = in_content[parent_index] or element.name in (
                "article",
                "main",
            )
            region, hint = self._judged(element, in_content[parent_index])
            self.regions[index] = min(
                region, self.regions[parent_index], key=(INERT, FURNITURE, REST).index
            )
            if self.regions[index] == REST:
                self.hints[index] = self.hints[parent_index] or hint
                self.articles[index] = self.articles[parent_index] or (
                    element if element.name == "article" else None
                )
        self._mark_title_and_core()

    def _judged(self, element: Element, in_content: bool) -> tuple[str, str]:
        """Return the region declared by the element's own markup (``REST`` if none) and its hint."""
        name, index = element.name, element.place
        if name in ("html", "body"):
            return REST, ""
        boilerplate_words, attribute_words, is_hidden = _classify_attributes(
            element, in_content
        )
        if is_hidden:
            return INERT, ""
        # Some sites wrap the whole page in a form, or name a wrapper after the sidebar beside it.
        is_wrapper = self._landmarks[index] and 2 * self._words[index] > self._words[0]
        if (
            is_wrapper
            and name not in ("aside", "footer", "nav")
            and not boilerplate_words & _COMMENT_WORDS
        ):
            return REST, ""
        if name in _INERT_TAGS or (
            boilerplate_words & _ADVERT_WORDS and element.block.name != "pre"
        ):
            return INERT, ""
        if name not in BLOCK_TAGS and element.block.name in _PARAGRAPHS:
            return REST, ""
        is_header = name == "header" or attribute_words & _HEADER_WORDS
        if (
            name in _BOILERPLATE_TAGS
            or boilerplate_words
            or (is_header and not in_content and not attribute_words & _ARTICLE_WORDS)
        ):
            return FURNITURE, ""
        may_be_link_list = (
            self._links[index] > 2 and name in BLOCK_TAGS and name not in _PARAGRAPHS
        )
        hints = [LINK_LIST] * (
            may_be_link_list and 4 * self._link_words[index] > 3 * self._words[index]
        )
        hints += sorted(attribute_words & _BOILERPLATE_HINT_WORDS)
        return REST, hints[0] if hints and not self._landmarks[index] else ""

    def _mark_title_and_core(self) -> None:
        """Assign the ``TITLE`` and ``CORE`` regions.

        Siblings with the same tag and attributes as the core can be part of it too, e.g. when an ad splits the text.
        """
        word_counts: Counter[Element] = Counter()
        for token in self.page.tokens:
            if token.words and self.regions[token.element.place] == REST:
                word_counts[token.element.block] += token.words * (
                    not token.element.in_link
                )
        if not word_counts:
            return
        headings = [block for block in word_counts if block.name == "h1"]
        title = min(
            headings,
            key=lambda block: (not self.articles[block.place], not word_counts[block]),
            default=None,
        )
        core = self._core(word_counts, title)
        include_siblings = core.name == "section" or (
            core.name != "article" and "class" in core.attributes
        )
        core_signature = (core.parent, core.name, core.attributes)
        core_hint = self.hints[core.place]
        for element in self.page.elements:
            if self.regions[element.place] != REST:
                continue
            if element is core or (
                include_siblings
                and (element.parent, element.name, element.attributes) == core_signature
            ):
                self.regions[element.place] = CORE
            elif element is title:
                self.regions[element.place] = TITLE
            elif element.parent:
                self.regions[element.place] = self.regions[element.parent.place]
            if (
                self.regions[element.place] != REST
                and self.hints[element.place] == core_hint
            ):
                self.hints[element.place] = ""

    def _core(self, word_counts: Counter[Element], title: Element | None) -> Element:
        """Return the container or article whose own paragraphs have the highest weighted count of non-link words.

        Articles are weighted 3x, as is the container where the text starts after the main heading. Words in blocks
        with a hint are weighted 1/5.
        """
        containers = self._containers()
        scores: Counter[Element] = Counter()
        lead_container = title and self.articles[title.place]
        for block, word_count in word_counts.items():
            container = self.articles[block.place] or containers[block.place]
            scores[container] += word_count / (5 if self.hints[block.place] else 1)
            if (
                title
                and not lead_container
                and block.place > title.place
                and word_count >= 10
            ):
                lead_container = container
        return max(
            scores,
            key=lambda element: scores[element]
            * 3 ** ((element is lead_container) + (element.name == "article")),
        )

    def _containers(self) -> list[Element]:
        """Return each element's paragraph container, indexed by ``place``, skipping lists and plain wrappers."""
        elements = self.page.elements
        containers = elements[:1]
        for element in elements[1:]:
            parent_block = element.parent.block
            skip_parent = (
                parent_block.name in _TEXT_GROUPS
                or self._words[parent_block.place] == self._words[element.place]
            )
            if element.name in _CONTAINERS:
                containers.append(element)
            else:
                containers.append(
                    containers[parent_block.place] if skip_parent else parent_block
                )
        return containers


def _classify_attributes(
    element: Element, in_content: bool
) -> tuple[set[str], set[str], bool]:
    """Return the boilerplate keywords in an element's class, id and role, all their words, and whether it is hidden.

    A name is classified by its last non-layout word: "reader-comments-list" marks comments, but "comments-open"
    does not. The id of a heading or content section is an anchor derived from its text, so only comment keywords
    count there.
    """
    if not element.attributes:
        return set(), set(), False
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(element.attributes)
    }
    id_is_anchor = element.name in _HEADINGS or (
        element.name == "section" and in_content
    )
    boilerplate_words, attribute_words = set(), set()
    for attribute in ("class", "id", "role"):
        for name in _MODIFIER.sub("", attributes.get(attribute, "")).split():
            words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
            attribute_words.update(words)
            semantic_words = [word for word in words if word not in _LAYOUT_WORDS]
            has_only_hint_words = set(semantic_words) <= _BOILERPLATE_HINT_WORDS
            matches = (
                set(semantic_words)
                if has_only_hint_words
                else set(semantic_words[-1:]) & _BOILERPLATE_WORDS
            )
            boilerplate_words |= (
                matches & _COMMENT_WORDS
                if attribute == "id" and id_is_anchor
                else matches
            )
    is_hidden_by_style = bool(_HIDING_STYLE.search(attributes.get("style", "")))
    return (
        boilerplate_words,
        attribute_words,
        is_hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true",
    )
