"""Parse an HTML page into blocks of visible text, each linked to its DOM element."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from trailmill.llm.html_names import (
    HEADING_TAGS,
    NAMING_ATTRIBUTES,
    ROOT_TAGS,
    MarkupSignals,
    signs_of,
)

# Block-level tags, void tags (no end tag), and tags whose content is not rendered as page text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that a start tag implicitly closes, innermost first. Every block-level tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Sentence-ending punctuation, and the closing quotes and brackets that may follow it.
SENTENCE_ENDS = tuple(".!?…。！？؟।")
CLOSING_MARKS = "\"')»’“”」"
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int conversion rejects numbers with thousands of digits, and no valid code point is that large.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. ``box`` is the nearest block-level element around its text, and ``article`` the outermost article.

    ``intrudes`` is true if the element is part of an inline ad or notice within its block.

    The fields from ``marked`` onward are finalized by ``html_layout``. ``marked`` is the element's own boilerplate
    score, from 0 to 1, and ``furniture`` is the maximum score over the element and its ancestors. ``is_apart`` is true
    if an article or headline suggests that the body text is elsewhere. ``opens_text`` flags an intro container: it has
    a headline followed by at most a lead paragraph, and the body text continues outside it.
    """

    tag: str
    parent: "Element | None"
    id: str = ""
    names: tuple[str, ...] = ()
    signs: MarkupSignals = MarkupSignals()
    intrudes: bool = False
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    article: "Element | None" = None
    box: "Element | None" = None
    marked: float = 0.0
    opens_text: bool = False
    holds_main: bool = False
    holds_headline: bool = False
    holds_links: bool = False
    furniture: float = 0.0
    in_body_text: bool = False
    is_apart: bool = False
    prose: int = 0
    passages: int = 0

    @property
    def exceeds_lead(self) -> bool:
        return self.passages > 1 and not self.opens_text

    def lineage(self) -> Iterator["Element"]:
        """Yield the element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """A block of visible text. ``prose`` is its number of non-link characters.

    A passage is a non-heading block that ends a sentence and is mostly non-link text. ``is_woven_in`` is true if the
    block is part of running text, where links do not indicate navigation. ``is_stray`` is true if its own text
    identifies it as boilerplate, or if it is a heading followed only by boilerplate.
    """

    text: str
    link_share: float
    element: Element
    is_woven_in: bool = False
    is_stray: bool = False
    prose: int = field(init=False)
    ends_sentence: bool = field(init=False)
    is_heading: bool = field(init=False)
    is_passage: bool = field(init=False)

    def __post_init__(self) -> None:
        self.prose = round(len(self.text) * (1 - self.link_share))
        self.ends_sentence = self.text.rstrip(CLOSING_MARKS).endswith(SENTENCE_ENDS)
        self.is_heading = self.element.tag in HEADING_TAGS
        self.is_passage = (
            self.ends_sentence and self.link_share < 0.5 and not self.is_heading
        )


class Page(NamedTuple):
    """A parsed page. Elements (root first) and blocks are both in document order."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace. Malformed markup is tolerated."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return Page(" ".join(parser.title.split()), parser.elements, parser.blocks)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("", None)
        self.current.box = self.current
        self.elements, self.blocks = [self.current], []
        self.open_tags, self.title = Counter(), ""
        self.pieces = []
        self.link_chars = 0
        self.after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self.after_break:
                self.end_block()
            self.pieces.append(" ")
            self.after_break = True
        elif tag in BLOCK_TAGS:
            self.end_block()
            for tag_to_close in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self.current.box.tag == tag_to_close:
                    self.handle_endtag(tag_to_close)
        if tag not in VOID_TAGS:
            self.current = _create_child_element(self.current, tag, attrs)
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            closed_element = self.current
            if closed_element.box is closed_element:
                self.end_block()
            self.current = closed_element.parent
            self.open_tags[closed_element.tag] -= 1
            if closed_element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.current.tag == "title" and not self.current.parent.unseen:
            self.title += data
        elif not (self.current.unseen or self.current.intrudes):
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.current.in_link else 0
            self.after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(text, min(self.link_chars / len(text), 1.0), self.current.box)
                )
            self.pieces, self.link_chars, self.after_break = [], 0, False


def _create_child_element(
    parent: Element, tag: str, attrs: list[tuple[str, str | None]]
) -> Element:
    element = Element(tag, parent, unseen=parent.unseen or tag in NON_CONTENT_TAGS)
    element.box = element if tag in BLOCK_TAGS else parent.box
    element.in_link, element.holds_main = parent.in_link, tag == "main"
    element.article = parent.article or (element if tag == "article" else None)
    aria_label = ""
    for name, value in attrs:
        if name == "href":
            element.in_link = not (
                parent.box.tag in HEADING_TAGS and (value or "").startswith("#")
            )
        elif name in NAMING_ATTRIBUTES and value and tag not in ROOT_TAGS:
            element.names += (value,)
            element.holds_main |= (name, value) == ("role", "main")
            element.id = value if name == "id" else element.id
        elif name == "aria-label":
            aria_label = value or ""
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE.search(value or "")
        ):
            element.unseen = tag not in ROOT_TAGS
    element.signs = signals = signs_of(
        tag, element.names, aria_label, parent.tag, parent.in_article
    )
    element.marked, element.opens_text = signals.mark, signals.names_opening
    if element.box is not element and element.box.tag not in HEADING_TAGS:
        element.intrudes = parent.intrudes or signals.names_intrusion
    element.in_article = parent.in_article or tag == "article" or element.holds_main
    return element
