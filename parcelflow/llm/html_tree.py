"""Parse an HTML page into block-level elements and their visible text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """article aside center details dialog div fieldset footer form header hgroup main menu nav
    section td th""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_ROOT_TAGS = frozenset({"html", "head", "body"})
# Maps each start tag to the open elements it implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits, and no code point needs more than seven.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element, with its `style_class` and the `words` of its class, id and role."""

    tag: str
    style_class: str
    words: frozenset[str]
    parent: Element | None
    article: Element | None = None
    chars: int = 0
    link_chars: int = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def is_part_of_prose(self) -> bool:
        return self.tag in _PROSE_TAGS


class TextBlock(NamedTuple):
    owner: Element
    text: str
    link_chars: int


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    hidden: bool


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the elements and text blocks in document order. The first element is the root."""
    parser = _PageParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.elements, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", "", frozenset(), None)]
        self.blocks: list[TextBlock] = []
        self._open = [_OpenTag("body", self.elements[0], False)]
        self._open_counts: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_text: list[str] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in _ROOT_TAGS:
            return
        while tag in _BLOCK_TAGS and self._open[-1].element.tag in {
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        }:
            if self._open[-1].tag in _INVISIBLE_TAGS:
                break
            self.handle_endtag(self._open[-1].element.tag)

        _, element, hidden = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        hidden = hidden or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS and not hidden:
            self._end_block()
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            words = frozenset(
                word.lower() for word in _NAME_WORD.findall(attribute_text)
            )
            element = Element(
                tag, attributes.get("class", ""), words, element, element.article
            )
            if tag == "article":
                element.article = element
            self.elements.append(element)
        self._open.append(_OpenTag(tag, element, hidden))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            if self._open[-1].element is not self._open[-2].element:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._open[-1].hidden:
            return
        is_whitespace = data.isspace()
        self._text.append(data)
        self._link_text.append(data if self._open_counts["a"] or is_whitespace else "")
        self._after_break &= is_whitespace

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...` as a comment, as browsers do. The base class rejects unknown sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            link_text = " ".join("".join(self._link_text).split())
            self.blocks.append(TextBlock(self._open[-1].element, text, len(link_text)))
        self._text, self._link_text = [], []


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
