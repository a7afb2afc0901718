"""Lenient single-pass HTML parser that splits a page into leaf blocks: the text runs between block-level tags."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

CONTENT, FURNITURE = "content", "furniture"

_MIN_WRAPPED_TEXT_LENGTH = 200

# HTML element categories, limited to those that affect how text is assigned to blocks.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_CONTROL_TAGS = frozenset("a button label".split())
_TAG_ROLES = {"article": CONTENT, "main": CONTENT} | dict.fromkeys(
    "aside dialog footer form header menu nav".split(), FURNITURE
)
# Open elements that each start tag closes implicitly. Every block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Keywords in class, id and role attributes that indicate main content or boilerplate.
_CONTENT_NAME_PATTERN = re.compile(
    r"article|content|entry|main|post|story|prose|\b(?:body|text)\b"
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|complementary|consent|contentinfo|cookie|copyright|disclaimer|discussion"
    r"|footer|masthead|menu|newsletter|pagination|popup|promo|recommend|related|sidebar|signup|sponsor|subscri|toolbar"
    r"|widget|\b(?:ads?|adslot|alert|aside|crumbs?|dialog|foot|gdpr|head|header|legal|login|modal|nav|navbar|navigation"
    r"|notice|pager|rail|replies|reply|respond|responses|search|share|sharing|side|social|tags|teaser|topbar)\b"
)
# Class names such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_NAME_PATTERN = re.compile(r"\b(?:has|with|without|no|and|category|tag)[-_]\S*")
_WORD_BREAK_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])|[\d_]")

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element containing the page's blocks in the index range ``[first, end)``.

    ``marks`` holds the tags and roles of the element and all its ancestors, and ``landmark`` is the nearest of
    those roles. ``article`` is the outermost ``<article>`` among the element and its ancestors.
    """

    tag: str
    parent: "Element | None"
    depth: int
    marks: frozenset[str]
    landmark: str | None
    first: int
    end: float = float("inf")
    article: "Element | None" = None


@dataclass
class Block:
    """A leaf block of text.

    ``linked`` is the link density: the fraction of the text inside links and controls. ``gap`` is the number of
    DOM levels separating this block from the previous one.
    """

    text: str
    element: Element
    linked: float
    gap: int


def parse_leaf_blocks(html: str | None) -> list[Block]:
    """Return a page's visible blocks in document order, or an empty list for null input.

    Character references are decoded and whitespace is collapsed.
    """
    parts = _MARKUP_PATTERN.split(html or "")
    parser = _PageParser(parts, wrappers=set())
    wrappers = parser.wrappers()
    return (_PageParser(parts, wrappers) if wrappers else parser).blocks


class _PageParser:
    """Parses a tokenized page. The stack holds ``(tag, block element, is_linked, is_hidden)`` for each open tag."""

    def __init__(self, parts: list[str], wrappers: set[int]):
        self.blocks: list[Block] = []
        self._wrappers = wrappers
        self._furniture: list[Element] = []
        self._stack = [
            ("", Element("body", None, 0, frozenset(), None, 0), False, False)
        ]
        self._open_at: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = self._lowest = 0

        self.add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self.close(tag.lower())
            elif tag:
                self.open(tag.lower(), attributes)
            if text:
                self.add_text(text)
        self.end_block()

    def wrappers(self) -> set[int]:
        """Return the indices of boilerplate elements that actually wrap the content, such as a page-wide form.

        A wrapper contains an ``<h1>`` or ``<main>`` block and most of the page's non-link text.
        """
        cum_length = [
            0,
            *accumulate(len(block.text) * (1 - block.linked) for block in self.blocks),
        ]
        cum_main_blocks = [
            0,
            *accumulate(
                not block.element.marks.isdisjoint(("h1", "main"))
                for block in self.blocks
            ),
        ]
        spans = [
            (element.first, min(element.end, len(self.blocks)))
            for element in self._furniture
        ]
        return {
            index
            for index, (start, end) in enumerate(spans)
            if cum_main_blocks[end] > cum_main_blocks[start]
            and cum_length[end] - cum_length[start]
            > max(cum_length[-1] / 2, _MIN_WRAPPED_TEXT_LENGTH)
        }

    def add_text(self, text: str) -> None:
        _, _, is_linked, is_hidden = self._stack[-1]
        if not is_hidden:
            text = _unescape_html(text)
            self._pieces.append(text)
            self._linked += is_linked and len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while (current_tag := self._stack[-1][1].tag) in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self.close(current_tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or (tag in _HIDDEN_TAGS and attributes.endswith("/")):
            return
        role, is_hidden = (
            _parse_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else (None, False)
        )
        _, element, is_linked, is_parent_hidden = self._stack[-1]
        if is_block:
            element = self._child(element, tag, role)
        else:
            is_linked = is_linked or tag in _CONTROL_TAGS or role == FURNITURE
        self._open_at[tag].append(len(self._stack))
        self._stack.append(
            (
                tag,
                element,
                is_linked,
                is_parent_hidden or is_hidden or tag in _HIDDEN_TAGS,
            )
        )

    def close(self, tag: str) -> None:
        is_block = tag in _BLOCK_TAGS
        positions = self._open_at[tag]
        if is_block:
            self.end_block()
        # Ignore unmatched end tags, and inline end tags that would close block elements nested inside them.
        if not positions or not (
            is_block
            or tag in _HIDDEN_TAGS
            or self._stack[positions[-1]][1] is self._stack[-1][1]
        ):
            return
        for _ in range(len(self._stack) - positions[-1]):
            closed_tag, element, _, _ = self._stack.pop()
            self._open_at[closed_tag].pop()
            if closed_tag in _BLOCK_TAGS:
                element.end = len(self.blocks)
                self._lowest = min(self._lowest, element.depth - 1)

    def end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._stack[-1][1]
        if text:
            gap = (
                max(element.depth, self.blocks[-1].element.depth if self.blocks else 0)
                - self._lowest
            )
            self.blocks.append(
                Block(text, element, min(1.0, self._linked / len(text)), gap)
            )
            self._lowest = element.depth
        self._pieces, self._linked = [], 0

    def _child(self, parent: Element, tag: str, attribute_role: str | None) -> Element:
        role = (
            FURNITURE
            if attribute_role == FURNITURE and tag != "main"
            else _TAG_ROLES.get(tag, attribute_role)
        )
        element = Element(
            tag,
            parent,
            parent.depth + 1,
            parent.marks,
            parent.landmark,
            len(self.blocks),
        )
        element.article = parent.article or (element if tag == "article" else None)
        if role == FURNITURE:
            self._furniture.append(element)
            if len(self._furniture) - 1 in self._wrappers:
                return element
        element.marks, element.landmark = (
            parent.marks | {tag, role or tag},
            role or parent.landmark,
        )
        return element


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Such a reference is not a valid code point anyway.
        return unescape(re.sub(r"&#\d{100,};?", "�", text))


def _parse_attributes(raw_attributes: str) -> tuple[str | None, bool]:
    """Return the role inferred from an element's attributes, and whether the element is hidden."""
    attributes = {
        name.lower(): value
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    is_hidden = "hidden" in attributes or bool(
        "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
    names = " ".join(
        [
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        ]
    )
    if not names:
        return None, is_hidden
    names = _WORD_BREAK_PATTERN.sub(" ", _LAYOUT_NAME_PATTERN.sub("", names)).lower()
    return (
        FURNITURE
        if _BOILERPLATE_NAME_PATTERN.search(names)
        else CONTENT if _CONTENT_NAME_PATTERN.search(names) else None
    ), is_hidden
