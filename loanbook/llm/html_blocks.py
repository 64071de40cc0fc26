"""A lenient HTML parser that splits a page into text blocks and classifies their elements."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# Tag names by category.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
NON_TEXT_TAGS = frozenset("audio button canvas label object select svg video".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
IMPLIED_END_TAGS |= {
    tag: set(siblings) for siblings in (("dd", "dt"), ("td", "th")) for tag in siblings
}

# Class, id or role keywords that mark boilerplate, and leading modifiers that only describe state.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog discussion
    disqus foot footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply respond search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references far outside the Unicode range; the longest exceed Python's int parsing limit.
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
UNSEEN = "unseen"


class Element(NamedTuple):
    """A block-level element. Parents precede their children, and index 0 is the page root."""

    tag: str
    parent: int
    role: str


class Block(NamedTuple):
    """The text between two block-level tags, and whether it is mostly link text."""

    text: str
    element: int
    linked: bool


@dataclass(slots=True)
class _OpenElement:
    tag: str
    element: int
    unseen: bool


def parse_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into elements and non-empty text blocks, tolerating malformed markup."""
    parser, pos = _BlockParser(), 0
    while match := MARKUP_PATTERN.search(page, pos):
        if text := page[pos : match.start()]:
            parser.text(text)
        closing, tag, attributes = match.groups("")
        tag, pos = tag.lower(), match.end()
        if closing:
            parser.end(tag)
        elif tag in END_TAG_PATTERNS and not attributes.endswith("/"):
            pos = END_TAG_PATTERNS[tag].search(page, pos).end()
        elif tag:
            parser.start(tag, attributes)
    parser.text(page[pos:])
    parser.flush()
    return parser.elements, parser.blocks


class _BlockParser:
    def __init__(self):
        self.elements = [Element("page", 0, "")]
        self.blocks = []
        self._stack = [_OpenElement("", 0, False)]
        self._open = defaultdict(int)
        self._parts, self._link_chars = [], 0

    def text(self, text: str) -> None:
        if text and not self._stack[-1].unseen:
            if "&" in text:
                text = html.unescape(OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
            self._parts.append(text)
            if self._open["a"]:
                self._link_chars += len(_normalize_whitespace(text))

    def flush(self) -> None:
        if not self._parts:
            return
        if text := _normalize_whitespace("".join(self._parts)):
            is_mostly_links = self._link_chars > 0.6 * len(text)
            self.blocks.append(Block(text, self._stack[-1].element, is_mostly_links))
        self._parts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if tag == "br":
            self.text(" ")
        elif is_block:
            self.flush()
            while (
                enclosing_tag := self._around()
            ) == "p" or enclosing_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.end(enclosing_tag)
        if tag in VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        role = _classify_element(tag, attributes)
        parent = self._stack[-1]
        if role == HEADER:
            role = "" if self._open["article"] or self._open["main"] else FURNITURE
        element_index = len(self.elements) if is_block else parent.element
        if is_block:
            self.elements.append(Element(tag, parent.element, role))
        skip_text = (
            parent.unseen or role == UNSEEN or (role == FURNITURE and not is_block)
        )
        self._stack.append(_OpenElement(tag, element_index, skip_text))
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        while self._open[tag]:
            if self._stack[-1].tag in BLOCK_TAGS and tag not in BLOCK_TAGS:
                return
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _around(self) -> str:
        return self.elements[self._stack[-1].element].tag


def _normalize_whitespace(text: str) -> str:
    # The ASCII space is the only printable whitespace, so most strings can skip the split.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> str:
    if tag in ("html", "body"):
        return ""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if (
        tag in NON_TEXT_TAGS
        or is_hidden
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return UNSEEN
    if MAIN in (tag, attrs.get("role")):
        return MAIN
    keywords = set()
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        parts = [part.lower() for part in NAME_PART_PATTERN.findall(name)]
        if MODIFIER_KEYWORDS.isdisjoint(parts[:1]):
            keywords.update(parts)
    if tag in BOILERPLATE_TAGS or keywords & BOILERPLATE_KEYWORDS:
        return FURNITURE
    if tag == HEADER or HEADER in keywords:
        return "" if keywords & {"article", "entry", "post", "story"} else HEADER
    return ARTICLE if ARTICLE in (tag, attrs.get("role")) else ""
