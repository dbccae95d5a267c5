"""Parse an HTML page into leaf blocks: the runs of text between block-level tags.

The parser tolerates malformed HTML, such as unclosed tags and duplicate end tags. It runs in time
linear in the page length, even for deeply nested or truncated pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements that start a new block, as in a browser's default style sheet.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not markup and is never rendered as page text.
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Elements whose content is markup but is not rendered as page text.
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes when they directly enclose it.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits, and no code point is that large.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds its class, id and role attribute values."""

    tag: str
    parent: Element | None = None
    names: str = ""
    linked: bool = False
    unseen: bool = False
    # The nearest block-level ancestor, or this element if it is block-level.
    holder: Element | None = None


@dataclass
class Block:
    """A run of unescaped, whitespace-normalized text and its enclosing element."""

    text: str
    element: Element
    link_share: float


@dataclass
class Page:
    """A parsed page: its elements (parents before children) and its blocks in document order."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    parser = _PageParser()
    markup = _OVERLONG_REFERENCE_PATTERN.sub("\ufffd", markup.removeprefix("\ufeff"))
    pos = 0
    while match := _MARKUP_PATTERN.search(markup, pos):
        if match.start() > pos:
            parser.add_text(markup[pos : match.start()])
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _RAW_END_TAG_PATTERNS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_END_TAG_PATTERNS[tag].search(markup, pos).end()
    parser.add_text(markup[pos:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        root = Element("")
        root.holder = root
        self.page = Page([root])
        self._current = root
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._inside: Element | None = None
        self._link_characters = 0
        self._after_line_break = False

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        # Treat a single <br> as whitespace and two in a row as a paragraph break.
        if is_block or (tag == "br" and self._after_line_break):
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_line_break = True
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        if is_block and tag != "button" and self._current.holder.tag == "p":
            self.close("p")
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            enclosing := self._current.holder if is_block else self._current
        ).tag in tags_to_close:
            self.close(enclosing.tag)
        parent = self._current
        attr_matches = _ATTRIBUTE_PATTERN.findall(attributes) if attributes else ()
        attrs = {
            name.lower(): "".join(value_groups) for name, *value_groups in attr_matches
        }
        hidden = "hidden" in attrs or (
            "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
        )
        self._current = element = Element(
            tag,
            parent,
            " ".join(attrs[name] for name in ("class", "id", "role") if name in attrs),
            parent.linked or (tag == "a" and "href" in attrs),
            parent.unseen
            or tag in _NON_TEXT_TAGS
            or (bool(hidden) and tag not in ("html", "body")),
        )
        element.holder = element if is_block else parent.holder
        self.page.elements.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            element = self._current
            # Closing an inline element does not close the block elements opened inside it.
            if (
                element.holder is element
                and tag not in _BLOCK_TAGS
                and not element.unseen
            ):
                return
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

    def add_text(self, text: str) -> None:
        if self._current.unseen:
            return
        text = html.unescape(text)
        self._parts.append(text)
        if stripped_text := text.strip():
            self._after_line_break = False
            if self._inside is None:
                self._inside = self._current
            elif self._inside is not self._current:
                self._inside = self._inside.holder
            if self._current.linked:
                self._link_characters += len(stripped_text)

    def end_block(self) -> None:
        if self._inside is not None:
            text = " ".join("".join(self._parts).split())
            link_density = min(self._link_characters / len(text), 1.0)
            self.page.blocks.append(Block(text, self._inside, link_density))
        self._parts.clear()
        self._inside, self._link_characters = None, 0
