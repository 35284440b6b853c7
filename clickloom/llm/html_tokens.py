"""Parse HTML into a sequence of tag and text tokens, and the elements they belong to.

Real pages have missing and duplicate closing tags, so this lenient single-pass parser gives every element exactly one
opening and one closing token. Links and plain formatting tags, such as `b`, are treated as part of the surrounding text.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

# HTML tag names, grouped by layout and closing behaviour.
BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
    """.split())
CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LINE_TAGS = _HEADINGS | frozenset(
    "caption dt figcaption option p pre summary th".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_UNNESTED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": "li",
    "option": "option",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Pseudo-tags for the root element and for the implicit element that wraps text between blocks.
PAGE, LOOSE_TEXT = "#page", "#text"

_MARKUP_PATTERN = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass(slots=True, eq=False)
class Element:
    """A node in the parsed HTML tree.

    `number` is its index in document order. `names` holds each class, id, role and itemprop value, split into words.
    """

    number: int
    tag: str
    names: tuple[tuple[str, ...], ...] = ()
    hidden: bool = False
    children: list["Element"] = field(default_factory=list)
    opening: int = 0

    @property
    def is_block(self) -> bool:
        return self.tag in BLOCK_TAGS or self.tag == LOOSE_TEXT


class Token(NamedTuple):
    """A tag or run of decoded text in `element`. `text` is None for opening and closing tags, empty for line breaks."""

    element: Element
    text: str | None = None
    words: int = 0
    linked: bool = False


class Page(NamedTuple):
    """A parsed page: its elements and tokens in document order, starting with the root."""

    elements: list[Element]
    tokens: list[Token]


def parse(markup: str) -> Page:
    """Parse HTML into elements and tokens, discarding comments, scripts and styles."""
    parser, position = _Parser(), 0
    for match in _MARKUP_PATTERN.finditer(markup):
        if match.start() > position:
            parser.add_text(markup[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.leave(match["name"].lower())
        elif match["name"]:
            parser.enter(match["name"].lower(), match["attributes"])
    parser.add_text(markup[position:])
    parser.leave(PAGE)
    return parser.page


class _Parser:
    def __init__(self) -> None:
        root = Element(0, PAGE)
        self.page = Page([root], [Token(root)])
        self._stack = [root]
        self._open = Counter([PAGE])
        self._linked = False

    def add_text(self, raw_text: str) -> None:
        text = html.unescape(raw_text)
        word_count = len(text.split())
        if word_count and not text.isascii():
            # Estimate words for languages without spaces: three UTF-8 bytes per character, a few characters per word.
            word_count = max(
                word_count, (len(text.encode(errors="replace")) - len(text)) // 6
            )
        if word_count:
            self._enter_line()
        if text:
            self.page.tokens.append(
                Token(self._stack[-1], text, word_count, self._linked)
            )

    def enter(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self.page.tokens.append(Token(self._stack[-1], ""))
        elif tag == "a":
            self._linked = "href" in attributes.lower()
        elif tag in BLOCK_TAGS:
            self._close_implied(tag)
            self._push(tag, *_parse_attributes(attributes))
        elif tag not in _UNNESTED_TAGS and not attributes.endswith("/"):
            names, hidden = _parse_attributes(attributes)
            if names or hidden or tag in CONTROL_TAGS or self._open[tag]:
                self._enter_line()
                self._push(tag, names, hidden)

    def leave(self, tag: str) -> None:
        if tag in _HEADINGS and self._stack[-1].tag in _HEADINGS:
            tag = self._stack[-1].tag
        if tag in ("a", "li", "nav", "td"):
            self._linked = False
        if tag in ("br", "p") and not self._open[tag]:
            self.page.tokens.append(Token(self._stack[-1], ""))
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            element = self._stack.pop()
            closed_tag = element.tag
            self._open[closed_tag] -= 1
            self.page.tokens.append(Token(element))

    def _close_implied(self, tag: str) -> None:
        if self._open["p"]:
            self.leave("p")
        if self._stack[-1].tag == LOOSE_TEXT or self._stack[-1].tag in _HEADINGS:
            self.leave(self._stack[-1].tag)
        while self._stack[-1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, "").split():
            self.leave(self._stack[-1].tag)

    def _enter_line(self) -> None:
        parent_tag = self._stack[-1].tag
        if parent_tag == PAGE or (
            parent_tag in BLOCK_TAGS and parent_tag not in _LINE_TAGS
        ):
            self._push(LOOSE_TEXT, (), False)

    def _push(self, tag: str, names: tuple, hidden: bool) -> None:
        element = Element(
            len(self.page.elements), tag, names, hidden, opening=len(self.page.tokens)
        )
        self._stack[-1].children.append(element)
        self._stack.append(element)
        self._open[tag] += 1
        self.page.elements.append(element)
        self.page.tokens.append(Token(element))


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[tuple[tuple[str, ...], ...], bool]:
    """Parse an attribute string into the element's tokenized names and whether it is hidden."""
    values = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_names = " ".join(values.get(key, "") for key in _NAMING_ATTRIBUTES).split()
    names = tuple(
        filter(
            None,
            (
                tuple(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
                for name in raw_names
            ),
        )
    )
    return names, "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
