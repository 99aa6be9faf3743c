"""Extract the main text of web pages by scoring their DOM elements.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. An element's score is discounted by its link density. The top-scoring element is
extracted, along with any siblings that appear to belong to the same article.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from starkeep.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, parse_page
from starkeep.llm.tasks import ship_package

# The fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_COMMAS = ",،、，"
_CONTENT_BONUS = 25

# A sibling must reach both this fraction of the top score and this absolute score, or be prose.
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_PROSE_CHARS, _PROSE_LINK_DENSITY = 80, 0.25

# A list or container in the article is treated as a menu at or above this link density.
_MENU_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the article from the full page in `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. The text is empty if the page is null, empty or has no article.
    Duplicate rows are preserved, and an existing `text` column is replaced.
    """
    ship_package(pages.sparkSession)

    @arrow_udf("string")
    def extract_articles(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py() or "") for html in html_batch],
            pa.string(),
        )

    return pages.withColumn(
        "text", extract_articles(make_valid_utf8(col("html").cast("string")))
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    return "\n\n".join(_Page(html).article())


class _Page:
    """A parsed page. Prefix sums over its blocks give an element's text length in constant time."""

    def __init__(self, html: str) -> None:
        self._blocks, self._elements = parse_page(html)
        # Some sites wrap the whole page in a form. All other forms are boilerplate.
        forms = [e for e in self._elements if e.tag == "form" and not e.holds_article]
        self._in_form = self._covered(forms)
        self._chars = [0, *accumulate(len(block.text) for block in self._blocks)]
        self._linked = [0, *accumulate(block.linked for block in self._blocks)]

    def article(self) -> list[str]:
        """Return the text of each article block, in document order."""
        if not (scores := self._scores()):
            return []
        top_candidate = max(scores, key=scores.get)
        container = _find_article_root(top_candidate)
        in_article = self._covered(
            [container, *self._siblings(container, scores, scores[top_candidate])]
        )
        in_menu = self._covered(
            [e for e in self._elements if self._is_menu(e, container)]
        )
        return [
            block.text
            for i, block in enumerate(self._blocks)
            if in_article[i] and not in_menu[i] and not self._in_form[i]
        ]

    def _scores(self) -> dict[Element, float]:
        """Compute content scores by element, returning only the positive ones."""
        raw_scores = defaultdict(float)
        for block, in_form in zip(self._blocks, self._in_form, strict=True):
            if not in_form:
                length = len(block.text)
                block_element = block.element
                comma_count = sum(map(block.text.count, _COMMAS))
                block_score = min(length / 25, 1) + min(length / 100, 3) + comma_count
                is_paragraph = (
                    block_element.end - block_element.first == 1
                    and not block_element.names_content
                )
                container = (
                    block_element.parent
                    if is_paragraph and block_element.parent
                    else block_element
                )
                for weight, ancestor in zip(
                    _ANCESTOR_SCORE_WEIGHTS,
                    _iter_self_and_ancestors(container),
                    strict=False,
                ):
                    raw_scores[ancestor] += weight * block_score
        scores = {
            element: (total + _CONTENT_BONUS * element.names_content)
            * (1 - self._density(element))
            for element, total in raw_scores.items()
        }
        return {element: score for element, score in scores.items() if score > 0}

    def _siblings(
        self, container: Element, scores: dict[Element, float], top_score: float
    ) -> Iterator[Element]:
        min_score = max(_SIBLING_POINTS, _SIBLING_SHARE * top_score)
        for element in self._elements:
            if element.parent is not container.parent or element.end == element.first:
                continue
            meets_threshold = scores.get(element, 0) >= min_score
            if container.tag == "article":
                # The page marks its article explicitly, so only another <article> can extend it.
                should_include = meets_threshold and element.tag == "article"
            else:
                is_headline = (
                    element.tag in HEADING_TAGS and element.end == container.first
                )
                should_include = (
                    meets_threshold or is_headline or self._is_prose(element)
                )
            if should_include:
                yield element

    def _is_prose(self, element: Element) -> bool:
        text = self._blocks[element.first].text
        if element.tag != "p" or self._density(element) >= _PROSE_LINK_DENSITY:
            return False
        return len(text) > _PROSE_CHARS or text.endswith(".")

    def _is_menu(self, element: Element, container: Element) -> bool:
        encloses_article = (
            element.first <= container.first and container.end <= element.end
        )
        is_candidate = (
            element.tag not in PARAGRAPH_TAGS
            and element.tag != "tr"
            and not encloses_article
        )
        return is_candidate and self._density(element) >= _MENU_LINK_DENSITY

    def _density(self, element: Element) -> float:
        """Return the link density: the fraction of the element's text that is inside links."""
        link_chars = self._linked[element.end] - self._linked[element.first]
        return link_chars / max(
            self._chars[element.end] - self._chars[element.first], 1
        )

    def _covered(self, elements: list[Element]) -> list[int]:
        """Count how many of the given elements contain each block."""
        deltas = [0] * (len(self._blocks) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas[:-1]))


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_article_root(top_candidate: Element) -> Element:
    """Return the nearest enclosing <article>, or else the outermost wrapper with the same text."""
    ancestors = list(_iter_self_and_ancestors(top_candidate))
    articles = [element for element in ancestors if element.tag == "article"]
    wrappers = [
        e
        for e in ancestors
        if (e.first, e.end) == (top_candidate.first, top_candidate.end)
    ]
    return articles[0] if articles else wrappers[-1]
