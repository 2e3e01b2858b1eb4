"""Extract the main text of web pages by scoring their element trees.

Elements identified as boilerplate by tag, role or name are excluded. Each remaining paragraph is
scored on its length and comma count, and the score propagates to its ancestors, decaying with each
level. An element's score is then discounted by its link density. The top-scoring element is kept,
along with its headline and any siblings that score well or look like prose.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column

from accrue.llm.arrays import apply_text_kernel
from accrue.llm.furniture import mark_boilerplate
from accrue.llm.html_tree import (
    HEADING_TAGS,
    Element,
    Paragraph,
    parse_page,
    subtree_totals,
)
from accrue.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Fraction of a paragraph's score given to its container, the container's parent, and so on.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Tags that can contain part of an article but never all of it.
_TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_TEXT_AND_TABLE_TAGS = _TEXT_BLOCK_TAGS | set(
    "table tbody td tfoot th thead tr".split()
)
_COMMAS = re.compile("[,،、，]")
_SIBLING_SCORE_RATIO = 0.2
_MIN_PROSE_LENGTH = 80
_LINK_DENSITY_THRESHOLD = 0.5
# Score multiplier for the container of the paragraph that follows a headline.
_HEADLINE_WEIGHT = 4
# Maximum number of blocks by which a headline may precede its article.
_MAX_HEADLINE_DISTANCE = 4
# With at least this many qualifying sibling containers, their parent is treated as the article.
_SIBLING_COUNT_THRESHOLD = 3


def extract_main_text(html: Column | str) -> Column:
    """Extract a page's article text, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed to single spaces.
    Null input and pages without an article return an empty string. Malformed markup is repaired,
    pages may have any length and depth, and score ties go to the first element. The result is a
    column expression, so duplicate rows, empty tables and other columns need no special handling.
    """
    return apply_text_kernel(_extract_batch, "string", html)


def extract(html: str) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    elements, paragraphs = parse_page(html)
    mark_boilerplate(elements, paragraphs)
    content = [
        paragraph for paragraph in paragraphs if not paragraph.element.is_furniture
    ]
    if not content:
        return ""
    article_elements = _ScoredTree(elements, content).article()
    indices = [i for i, p in enumerate(paragraphs) if p.element in article_elements]
    article = [paragraphs[i] for i in indices]
    if (
        article
        and article[0].element.tag not in HEADING_TAGS
        and not any(map(_is_headline, article))
    ):
        article = _find_lead_paragraphs(paragraphs[: indices[0]]) + article
    return "\n".join(paragraph.text for paragraph in article)


def _extract_batch(pages: pa.Array) -> pa.Array:
    return pa.array([extract(page.decode()) for page in pages.to_pylist()], pa.string())


class _ScoredTree:
    """Text length, link density, prose paragraph count and score for each element with text."""

    def __init__(self, elements: list[Element], paragraphs: list[Paragraph]):
        self.length = subtree_totals(
            elements, [(p.element, len(p.text)) for p in paragraphs]
        )
        self.elements = [element for element in elements if element in self.length]
        link_lengths = subtree_totals(
            self.elements, [(p.element, p.linked) for p in paragraphs]
        )
        self.density = {el: link_lengths[el] / self.length[el] for el in self.elements}
        prose_counts = [
            (p.element, 1) for p in paragraphs if len(p.text) >= _MIN_PROSE_LENGTH
        ]
        self.prose = subtree_totals(self.elements, prose_counts)

        base_scores = _score_containers(paragraphs)
        # Maximum (peak) and sum (points) of the link-discounted container scores in each subtree.
        self.peak = Counter(
            {el: base_scores[el] * (1 - self.density[el]) for el in base_scores}
        )
        self.points = subtree_totals(self.elements, list(self.peak.items()))
        for element in reversed(self.elements[1:]):
            self.peak[element.parent] = max(
                self.peak[element.parent], self.peak[element]
            )

        boosted_containers = {
            _find_container(curr)
            for prev, curr in pairwise(paragraphs)
            if _is_headline(prev)
        }
        self.scores = Counter()
        for element, base_score in base_scores.items():
            level_weights = (
                (_HEADLINE_WEIGHT, *_ANCESTOR_SCORE_WEIGHTS[1:])
                if element in boosted_containers
                else _ANCESTOR_SCORE_WEIGHTS
            )
            for level_weight in level_weights:
                if element is None:
                    break
                element_weight = (1 - self.density[element]) * element.emphasis
                self.scores[element] += base_score * level_weight * element_weight
                element = element.parent

    def article(self) -> set[Element]:
        """Return the top element, qualifying siblings and their descendants, except link lists."""
        selected = self._containers()
        for element in self.elements:
            if element.parent in selected and not self._is_link_list(element):
                selected.add(element)
        return {element for element in selected if not element.is_furniture}

    def _containers(self) -> set[Element]:
        best = max(self.elements, key=self.scores.__getitem__)
        best = wrapper = best.article or best
        while wrapper.parent and self.length[wrapper.parent] == self.length[wrapper]:
            wrapper = wrapper.parent
        siblings = {
            element
            for element in self.elements
            if element.parent is wrapper.parent
            and self._continues(best, wrapper, element)
        }
        is_split = (
            sum(el.tag not in _TEXT_BLOCK_TAGS for el in siblings)
            >= _SIBLING_COUNT_THRESHOLD
        )
        if is_split and wrapper.parent.parent and not best.article:
            siblings.add(wrapper.parent)
        return {best, *siblings}

    def _continues(self, best: Element, wrapper: Element, sibling: Element) -> bool:
        """Check whether a sibling of ``best``'s outermost ``wrapper`` belongs to its article."""
        if best.article and sibling.tag != wrapper.tag or self._is_link_list(sibling):
            return False
        if sibling.tag in _TEXT_AND_TABLE_TAGS - {"td", "th", "tr"}:
            return self.density[sibling] < _LINK_DENSITY_THRESHOLD / 2
        matches_wrapper = (sibling.tag, sibling.classes) == (
            wrapper.tag,
            wrapper.classes,
        )
        if (
            matches_wrapper
            and (wrapper.classes or wrapper.tag == "section")
            and not best.article
        ):
            return True
        # Comment threads and teaser lists spread their score over many containers.
        is_concentrated = 3 * self.peak[sibling] >= 2 * self.points[sibling]
        # A single paragraph in its own container is compared on the final scores, which include
        # the emphasis weight of the best element.
        is_continuation = (
            self.prose[sibling] > 1
            or sibling.emphasis > 1
            or matches_wrapper
            and wrapper is best
        )
        metric = self.points if is_continuation else self.scores
        return (
            is_concentrated and metric[sibling] >= metric[best] * _SIBLING_SCORE_RATIO
        )

    def _is_link_list(self, element: Element) -> bool:
        is_list = element.tag in ("div", "ol", "section", "table", "ul")
        return is_list and self.density[element] > _LINK_DENSITY_THRESHOLD


def _score_containers(paragraphs: list[Paragraph]) -> Counter:
    """Compute each container's base score from its own paragraphs."""
    scores = Counter()
    for paragraph in paragraphs:
        text = paragraph.text
        scores[_find_container(paragraph)] += (
            1 + len(_COMMAS.findall(text)) + min(len(text) / 100, 3)
        )
    return scores


def _find_container(paragraph: Paragraph) -> Element:
    """Return the container that receives a paragraph's score.

    Short table cells count as part of the surrounding text; long ones indicate a layout table.
    """
    skipped_tags = (
        _TEXT_AND_TABLE_TAGS
        if len(paragraph.text) < _MIN_PROSE_LENGTH
        else _TEXT_BLOCK_TAGS
    )
    element = paragraph.element
    for _ in _ANCESTOR_SCORE_WEIGHTS:
        element = element.parent if element.tag in skipped_tags else element
    return element


def _is_headline(paragraph: Paragraph) -> bool:
    return paragraph.element.tag == "h1" and not paragraph.linked


def _find_lead_paragraphs(preceding: list[Paragraph]) -> list[Paragraph]:
    """Return the headline just before an article and any prose between the two."""
    lead = []
    for paragraph in preceding[-_MAX_HEADLINE_DISTANCE:]:
        if paragraph.element.is_furniture:
            continue
        if _is_headline(paragraph):
            lead = [paragraph]
        elif paragraph.linked > len(paragraph.text) * _LINK_DENSITY_THRESHOLD:
            lead = []
        elif lead and len(paragraph.text) >= _MIN_PROSE_LENGTH:
            lead.append(paragraph)
    return lead
