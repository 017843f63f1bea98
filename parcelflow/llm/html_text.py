"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and its score propagates to its nearest
ancestors. A container's score is discounted by its link density. The highest-scoring container is
selected, along with any siblings that appear to continue the article.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    parse_page,
)
from parcelflow.llm.rows import apply_text_udf

_BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
# Keywords in a class, id or role attribute that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
    discussion disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply respond share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
_CONTENT_WORDS = _ARTICLE_WORDS | {"body", "content", "main", "text"}
_ARTICLE_TAGS = frozenset({"article", "main"})
_HEADER = frozenset({"header"})

# Fraction of a paragraph's score propagated to its parent, grandparent and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 5
_SIBLING_SCORE_RATIO = 0.2
_MAX_SIBLING_LINK_DENSITY = 0.25
_MAX_ARTICLE_LINK_DENSITY = 0.6


def main_text(html: Column | str) -> Column:
    """Extract article text, one block per line. Return "" if the page is null or has no article."""
    return apply_text_udf(_extract_article_text, "string", html)


def extract_main_text(pages: DataFrame, *, html_column: str = "html") -> DataFrame:
    """Replace the HTML column with each page's main `text` and its length, `n_chars`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded and whitespace within a block is collapsed.
    Malformed markup is parsed on a best-effort basis, with no limit on length or depth. Ties
    between containers go to the first in document order.

    Every input row produces a result, including duplicates. Other columns are preserved, except
    that existing `text` and `n_chars` columns are overwritten.
    """
    extracted_df = pages.withColumn("text", main_text(html_column))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long")).drop(
        *{html_column} - {"text"}
    )


def _extract_article_text(html: bytes) -> str:
    elements, blocks = parse_page(html.decode("utf-8-sig", "replace"))
    _compute_text_lengths(elements, blocks)
    boilerplate = _find_boilerplate(elements)
    blocks = [block for block in blocks if block.owner not in boilerplate]
    if not blocks:
        return ""
    _compute_text_lengths(elements, blocks)
    scores = _score_elements(blocks)
    best = _expand_to_article(
        max(elements, key=lambda element: scores.get(element, -1))
    )
    scores[best] = max(scores.values())
    if best.link_chars == best.chars:
        return ""
    selected = {
        best,
        *(title for title in _find_titles(elements) if title.parent is best.parent),
    }
    for element in elements:
        if element.parent is best.parent and _is_article_continuation(
            best, element, scores
        ):
            selected.add(element)
        elif element.parent in selected and not _is_link_list(element):
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.owner in selected)


def _compute_text_lengths(elements: list[Element], blocks: list[TextBlock]) -> None:
    """Set each element's total text and link lengths. Parents must precede their children."""
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.owner.chars += len(block.text)
        block.owner.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return the elements that belong to menus, comments and other boilerplate.

    Two kinds of false positive are excluded: a wrapper around the whole article, such as a
    page-wide form or a `with-sidebar` layout, and the headings in an article's own header.
    """
    root, wrappers = elements[0], set()
    for element in reversed(elements):
        if element.tag in ("main", "h1") or element in wrappers:
            wrappers.update((element, element.parent))

    markers: dict[Element | None, frozenset[str]] = {None: frozenset()}
    for element in elements:
        own_markers = (_BOILERPLATE_TAGS & {element.tag}) | (
            _BOILERPLATE_WORDS & element.words
        )
        contains_article = (
            element.tag in _ARTICLE_TAGS or 2 * element.chars > root.chars
        )
        if element in wrappers and contains_article and own_markers != _HEADER:
            own_markers = frozenset()
        markers[element] = own_markers | markers[element.parent]

    def is_article_heading(element: Element) -> bool:
        is_heading = element.tag in HEADING_TAGS and markers[element] == _HEADER
        return is_heading and bool(
            element.article or _ARTICLE_WORDS & element.parent.words
        )

    return {
        element
        for element in elements
        if markers[element] and not is_article_heading(element)
    }


def _score_elements(blocks: list[TextBlock]) -> dict[Element, float]:
    raw_scores: dict[Element, float] = {}
    for block in blocks:
        length = len(block.text)
        comma_count = sum(map(block.text.count, ",，、،"))
        block_score = (1 + comma_count + min(length // 100, 3)) * min(
            length / _FULL_PARAGRAPH_CHARS, 1
        )
        ancestor = (
            block.owner.parent if block.owner.tag in PARAGRAPH_TAGS else block.owner
        )
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor is None:
                break
            raw_scores[ancestor] = raw_scores.get(ancestor, 0) + weight * block_score
            ancestor = ancestor.parent

    def adjust_score(element: Element, raw_score: float) -> float:
        has_content_hint = (
            element.tag in _ARTICLE_TAGS or _CONTENT_WORDS & element.words
        )
        return (raw_score + _CONTENT_BONUS * bool(has_content_hint)) * (
            1 - element.link_density
        )

    return {
        element: adjust_score(element, raw_score)
        for element, raw_score in raw_scores.items()
    }


def _expand_to_article(best: Element) -> Element:
    """Expand the best element to its enclosing article, list, table or wrapper with no other text."""
    best = best.article or best
    while best.parent and (best.is_part_of_prose or best.parent.chars == best.chars):
        best = best.parent
    return best


def _find_titles(elements: list[Element]) -> Iterator[Element]:
    """Yield each `h1` with non-link text, expanded to its outermost wrapper with no other text."""
    for element in elements:
        if element.tag == "h1" and element.link_chars < element.chars:
            while element.parent and element.parent.chars == element.chars:
                element = element.parent
            yield element


def _is_article_continuation(
    best: Element, sibling: Element, scores: dict[Element, float]
) -> bool:
    if sibling.link_density > _MAX_SIBLING_LINK_DENSITY:
        return False
    meets_threshold = scores.get(sibling, 0) >= max(
        10, _SIBLING_SCORE_RATIO * scores[best]
    )
    same_tag_and_class = (sibling.tag, sibling.style_class) == (
        best.tag,
        best.style_class,
    )
    if best.tag in _ARTICLE_TAGS:
        return same_tag_and_class and meets_threshold
    is_matching_container = same_tag_and_class and (
        bool(best.style_class) or best.tag == "section"
    )
    return meets_threshold or is_matching_container or sibling.is_part_of_prose


def _is_link_list(element: Element) -> bool:
    is_list = element.tag in ("div", "ol", "section", "ul")
    return is_list and element.link_density > _MAX_ARTICLE_LINK_DENSITY
