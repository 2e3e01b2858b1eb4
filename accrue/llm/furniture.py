"""Distinguish page boilerplate (flagged as ``is_furniture``) from candidate article content."""

from __future__ import annotations

import re
from collections import Counter

from accrue.llm.html_tree import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Element,
    Paragraph,
    subtree_totals,
)
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Comment section headings in English, French, German and Spanish, with an optional count.
_COMMENT_HEADING = re.compile(
    r"(\d+ )?(?:(?:reader |user )?comments?|leave a (?:comment|reply)|replies|commentaires?"
    r"|kommentare?|comentarios?):?( \(?\d+\)?)?",
    re.IGNORECASE,
)
# Below this prose length, a page consisting of a single notice or form has no article.
_MIN_WRAPPED_LENGTH = 80


def mark_boilerplate(elements: list[Element], paragraphs: list[Paragraph]) -> None:
    """Finalize each element's ``is_furniture`` flag once the whole page is parsed.

    The flag propagates to descendants, except from elements that wrap the article itself. If the
    page has a main region with text, everything outside it is also marked as boilerplate.
    """
    _mark_comment_sections(elements, paragraphs)
    wrappers = _find_article_wrappers(elements, paragraphs)
    for element in elements[1:]:
        if element in wrappers or element.parent.is_furniture:
            element.is_furniture = element.parent.is_furniture
    if any(p.element.main and not p.element.is_furniture for p in paragraphs):
        for element in elements:
            element.is_furniture |= element.main is None


def _mark_comment_sections(
    elements: list[Element], paragraphs: list[Paragraph]
) -> None:
    """Mark the smallest container that starts with a comment heading and contains further text."""
    headings = [
        paragraph for paragraph in paragraphs[1:] if _is_comment_heading(paragraph)
    ]
    if not headings:
        return
    paragraph_counts = subtree_totals(
        elements, [(paragraph.element, 1) for paragraph in paragraphs]
    )
    first_paragraph = {}
    for paragraph in paragraphs:
        element = paragraph.element
        while element and element not in first_paragraph:
            first_paragraph[element], element = paragraph, element.parent
    for heading in headings:
        element = heading.element
        while paragraph_counts[element] == 1:
            element = element.parent
        if first_paragraph[element] is heading and element not in (
            element.article,
            element.main,
        ):
            element.is_furniture = True


def _is_comment_heading(paragraph: Paragraph) -> bool:
    """Check whether a paragraph is the heading of a comment section.

    Inside an article a count is required, as the heading could just title a section about comments.
    """
    element = paragraph.element
    match = element.tag in HEADING_TAGS and _COMMENT_HEADING.fullmatch(paragraph.text)
    return (
        bool(match)
        and element.tag != "h1"
        and (any(match.groups()) or not element.article)
    )


def _find_article_wrappers(
    elements: list[Element], paragraphs: list[Paragraph]
) -> set[Element]:
    """Find boilerplate elements that contain the article, such as layouts or unclosed tags."""

    def count_descendants(targets: list[Element]) -> Counter:
        return subtree_totals(elements, [(element.parent, 1) for element in targets])

    root = elements[0]
    headlines = [element for element in elements if element.tag == "h1"]
    prose_lengths = subtree_totals(
        elements, [(p.element, len(p.text) - p.linked) for p in paragraphs]
    )
    main_counts = count_descendants(
        [element for element in elements if element.main is element]
    )
    h1_counts = count_descendants(headlines)
    article_h1_counts = count_descendants([h1 for h1 in headlines if h1.article])

    def wraps_article(element: Element) -> bool:
        if main_counts[element]:
            return True
        if element.tag in BOILERPLATE_TAGS - {"form"}:
            return (
                article_h1_counts[element] > 0
                and 2 * prose_lengths[element] > prose_lengths[root]
            )
        if article_h1_counts[element]:
            return True
        is_page_form = element.tag == "form" and not headlines
        min_prose_ratio = 0.5 if h1_counts[element] else 0.9 if is_page_form else 1
        return (
            prose_lengths[element]
            >= min_prose_ratio * prose_lengths[root]
            > _MIN_WRAPPED_LENGTH
        )

    return {
        element
        for element in elements
        if element.is_furniture and wraps_article(element)
    }
