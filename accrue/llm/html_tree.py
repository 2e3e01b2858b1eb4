"""Parse HTML into an element tree and a list of paragraphs, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Block-level tags, which delimit paragraphs.
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Void elements, which have no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags whose content is excluded from text extraction.
_SKIPPED_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role tokens that indicate boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus footer gdpr header masthead menu modal nav
    navigation newsletter notice pager pagination popup promo related replies reply respond search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Layout prefixes and suffixes often attached to those tokens, as in topnav or commentlist.
_AFFIXES = re.compile(
    "^(?:bottom|left|main|page|right|side|site|sub|top|user)"
    "|(?:area|bar|block|box|form|links|list|section|slot|wrap|wrapper)$"
)
# Tokens that indicate the article, plus generic content tokens that may also match site layout.
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_CONTENT_NAMES = _ARTICLE_NAMES | {"body", "content", "main", "text"}
# Modifier classes such as has-sidebar or comments-open do not describe the element's own role.
_MODIFIERS = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with|without)[-_]\S*|comments[-_](?:closed|open)|ad-free)"
)
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A DOM node with content and boilerplate flags derived from its tag and attributes."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ):
        self.tag = tag
        self.parent = parent
        self.classes = attributes.get("class")
        self.block = self if tag in _BLOCK_TAGS else parent.block
        enclosing_article = parent and parent.article
        self.article = enclosing_article or (self if tag == "article" else None)
        is_main = "main" in (tag, attributes.get("role"))
        self.main = parent and parent.main or (self if is_main else None)
        self.is_code = tag in ("code", "pre") or bool(parent and parent.is_code)
        is_link_target = "href" not in attributes and (
            "name" in attributes or "id" in attributes
        )
        self.is_link = (
            tag == "a" and not is_link_target or bool(parent and parent.is_link)
        )

        # Inside code blocks, classes such as "comment" are for syntax highlighting.
        tokens = (
            _attribute_tokens(tag, attributes)
            if attributes and not self.is_code
            else set()
        )
        boilerplate_hints = tokens & _BOILERPLATE_NAMES | {tag} & BOILERPLATE_TAGS
        if enclosing_article:
            # An article's header contains its headline, and nested articles are user comments.
            boilerplate_hints = boilerplate_hints - {"header"} | {tag} & {"article"}
        elif tokens & _ARTICLE_NAMES or self.main and "site" not in tokens:
            boilerplate_hints.discard("header")
        self.is_furniture = bool(boilerplate_hints) and not is_main
        self.emphasis = (
            4 if tag == "article" else 2 if is_main or tokens & _CONTENT_NAMES else 1
        )
        self.is_unread = bool(
            (parent and parent.is_unread)
            or tag in _SKIPPED_TAGS
            or (self.is_furniture and self.block is not self)
            or (attributes and _is_hidden(attributes))
        )


class Paragraph(NamedTuple):
    """The text between block tags, with its block element and link text length."""

    element: Element
    text: str
    linked: int


def parse_page(html: str) -> tuple[list[Element], list[Paragraph]]:
    """Return the page's elements (root first) and paragraphs, both in document order."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser.end_paragraph()
    return parser.elements, parser.paragraphs


def subtree_totals(
    elements: list[Element], values: list[tuple[Element, float]]
) -> Counter:
    """Sum the values of each element and all its descendants."""
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _attribute_tokens(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Tokenize class, id, itemprop and role, adding joined bigrams and affix-stripped forms."""
    # Skip a heading's id, which just repeats its text.
    attr_names = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "id", "itemprop", "role")
    )
    attr_text = _MODIFIERS.sub(
        "", " ".join(attributes.get(name) or "" for name in attr_names)
    )
    words = [word.lower() for word in _NAME_WORDS.findall(attr_text)]
    return {
        *words,
        *map("".join, pairwise(words)),
        *(_AFFIXES.sub("", word) for word in words),
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html", {}, None)]
        self.paragraphs: list[Paragraph] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "a" and not self._open[-1].block.is_link:
            while self._open[-1].is_link:
                self.handle_endtag("a")
        if tag in _BLOCK_TAGS:
            self.end_paragraph()
            while tag != "br" and (block_tag := self._open[-1].block.tag) in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self.handle_endtag(block_tag)
        if tag not in _VOID_TAGS:
            self.elements.append(Element(tag, dict(attrs), self._open[-1]))
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_paragraph()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_paragraph()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._texts.append(data)
            self._linked += len(" ".join(data.split())) if self._open[-1].is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do; the base class may raise."""
        return self.parse_bogus_comment(i, report)

    def end_paragraph(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.paragraphs.append(Paragraph(self._open[-1].block, text, self._linked))
        self._texts, self._linked = [], 0
