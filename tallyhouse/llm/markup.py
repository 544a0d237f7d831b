"""Lenient HTML parsing that extracts blocks of visible text in a single linear pass."""

import html
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that start a new block, split into text structure and page layout.
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody tfoot thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav search section "
    "td th".split()
)
_PROSE_TAGS = HEADINGS | {"p"}
# Void and document-level elements, followed by elements whose text is not readable content.
_SKIPPED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IGNORED_CONTENT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
       | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES_PATTERN}>?
         (?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
       | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
       | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects very long digit strings. Eight digits already exceed the Unicode range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """A block-level element, or a link that spans a whole block.

    ``names`` concatenates its class, id, role and itemprop attributes.
    """

    parent: int
    tag: str
    classes: str
    names: str


class Block(NamedTuple):
    """A run of text between block-level tags or line breaks, with its link character count."""

    element: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: int
    depth_of_element: int
    is_link: bool
    is_unread: bool
    is_aside: bool = False


class ParsedPage:
    """A parsed page with its ``title``, ``elements`` (root first) and ``blocks`` in document order.

    Character references are decoded and whitespace within a block is collapsed. Missing and
    unmatched end tags are tolerated, and a truncated page keeps the text up to the truncation.

    A block is dropped if it lies entirely in inline elements whose names match ``is_boilerplate``,
    unless it is a heading or preformatted. Within a sentence, such elements are parsed normally.
    """

    def __init__(
        self, page: str, is_boilerplate: Callable[[str], bool] = lambda _: False
    ) -> None:
        self.title = ""
        self.elements = [Element(0, "body", "", "")]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("body", 0, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._is_aside = is_boilerplate
        self._has_own_text = False

        position = 0
        for match in _MARKUP_RE.finditer(page):
            self._add_text(page[position : match.start()])
            position = match.end()
            tag = (match["tag"] or match["raw"] or "").lower()
            if tag == "title":
                self.title = self.title or " ".join(
                    _decode_entities(match["content"] or "").split()
                )
            elif tag in ("br", "hr"):
                self._end_block()
            elif match["end"]:
                self._close(tag)
            elif match["tag"] and tag not in _SKIPPED_TAGS:
                self._start(tag, match["attributes"])
        self._add_text(page[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unread:
            self._pieces.append(_decode_entities(text))
            self._has_own_text |= not (
                self._open[-1].is_aside or self._pieces[-1].isspace()
            )
            if self._open[-1].is_link:
                self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._has_own_text and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1].element
            if (
                self._link_chars >= len(text)
                and self.elements[element].tag not in _PROSE_TAGS
            ):
                self.elements.append(Element(element, "a", "", ""))
                element = len(self.elements) - 1
            self.blocks.append(Block(element, text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars, self._has_own_text = [], 0, False

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in TEXT_TAGS or tag in LAYOUT_TAGS
        if is_block:
            self._end_block()
            while self.elements[self._open[-1].element].tag in _IMPLIED_END_TAGS.get(
                tag, {"p"}
            ):
                self._unwind(self._open[-1].depth_of_element)
        elif tag == "a":
            self._close(tag)
        if raw_attrs.endswith("/") and tag != "a":
            return

        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        _, element, depth, is_link, is_ignored, is_boilerplate = self._open[-1]
        names = " ".join(attrs.get(name, "") for name in _NAMING_ATTRIBUTES)
        if is_block:
            self.elements.append(Element(element, tag, attrs.get("class", ""), names))
            element = len(self.elements) - 1
            depth = len(self._open)
        is_link = is_link or (tag == "a" and "href" in attrs)
        is_ignored = is_ignored or tag in _IGNORED_CONTENT_TAGS or _is_hidden(attrs)
        is_exempt = self._open_tags["pre"] or self.elements[element].tag in HEADINGS
        is_boilerplate = not (is_block or is_exempt) and (
            is_boilerplate or self._is_aside(names)
        )
        self._open.append(
            _OpenElement(tag, element, depth, is_link, is_ignored, is_boilerplate)
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``. Inline end tags only match within the current block."""
        is_block = tag in TEXT_TAGS or tag in LAYOUT_TAGS
        if is_block:
            self._end_block()
        if self._open_tags[tag]:
            stop_depth = 0 if is_block else self._open[-1].depth_of_element
            for depth in range(len(self._open) - 1, stop_depth, -1):
                if self._open[depth].tag == tag:
                    return self._unwind(depth)

    def _unwind(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1


def _decode_entities(text: str) -> str:
    return html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text


def _is_hidden(attrs: dict[str, str]) -> bool:
    style_match = _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    return bool(style_match) or "hidden" in attrs or attrs.get("aria-hidden") == "true"
