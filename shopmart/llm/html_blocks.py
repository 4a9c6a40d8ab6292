"""Split HTML into text blocks: the runs of text between block-level tags, with their tag paths.

Like a browser, the scanner tolerates malformed markup such as unclosed and unmatched tags. It runs
in linear time regardless of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Inline elements do not break a text block; void elements have no content.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture
    q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not rendered as part of the page.
_SKIPPED_TAGS = frozenset(
    "audio canvas datalist iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "body": ("head",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``names`` holds the tokens of its class, id, role and itemprop."""

    tag: str
    names: tuple[str, ...] = ()
    parent: "Element | None" = None
    is_unseen: bool = False


@dataclass(slots=True)
class Block:
    """A text block with its link character count and containing element."""

    text: str
    link_chars: int
    element: Element


@dataclass(slots=True)
class Page:
    """A page's text blocks and elements in document order, with parents before children."""

    blocks: list[Block]
    elements: list[Element]


@lru_cache(maxsize=4096)
def _parse_attributes(markup: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's name tokens and whether it is hidden."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(markup)}
    raw_names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return (
        tuple(token.lower() for token in _NAME_PART_PATTERN.findall(raw_names)),
        is_hidden,
    )


class _Scanner:
    def __init__(self):
        root = Element("")
        self.page = Page([], [root])
        self._current = root
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(_unescape(text) if "&" in text else text)
            if self._in_link:
                self._link_chars += len(text)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.page.blocks.append(Block(text, link_chars, self._current))
            self._parts, self._link_chars = [], 0

    def _leave(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        return closed.tag

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        is_hidden = is_hidden or tag in _SKIPPED_TAGS
        if tag not in _INLINE_TAGS:
            if not is_hidden and not self._current.is_unseen:
                self.end_block()
            tags_to_close = (
                ()
                if tag in _VOID_TAGS or tag in _SKIPPED_TAGS
                else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._current.tag in tags_to_close:
                self._leave()
        is_unseen = is_hidden or self._current.is_unseen
        is_empty = tag in _VOID_TAGS or is_unseen and attributes.endswith("/")
        if not is_empty and (is_unseen or tag not in _INLINE_TAGS):
            self._current = Element(tag, names, self._current, is_unseen)
            self.page.elements.append(self._current)
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while True:
                if not self._current.is_unseen:
                    self.end_block()
                if self._leave() == tag:
                    break
        elif tag in ("p", "br") and not self._current.is_unseen:
            self.end_block()

    def finish(self) -> Page:
        while self._current.is_unseen:
            self._leave()
        self.end_block()
        return self.page


def _unescape(text: str) -> str:
    """Decode HTML entities. Overlong numeric ones, which Python may reject, become U+FFFD."""
    return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def split_page(html: str | None) -> Page:
    """Parse HTML into visible text blocks, decoding entities and collapsing whitespace."""
    scanner = _Scanner()
    fields = _MARKUP_PATTERN.split(html or "")
    scanner.add_text(fields[0])
    for is_end_tag, tag, attributes, text in zip(*(fields[i::5] for i in (2, 3, 4, 5))):
        if is_end_tag:
            scanner.end(tag.lower())
        elif tag:
            scanner.start(tag.lower(), attributes)
        if text:
            scanner.add_text(text)
    return scanner.finish()
