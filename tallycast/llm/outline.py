"""Parse an HTML page into a token sequence of block elements and text blocks.

Each token hashes a tag or text together with its ancestor path, so the same tag or text under a
different path gets a different token. The two lowest bits encode the token type: start tag, end
tag or text.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

OPENS, CLOSES, IS_TEXT, KINDS = 0, 1, 2, 4

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = frozenset(
    "body main article section div center form table tbody tr td".split()
)

_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form dialog menu button select svg".split()
)
_BLOCK_TAGS = (
    HEADINGS
    | LAYOUT_TAGS
    | set(
        "nav header footer aside dialog menu figure figcaption details summary".split()
    )
    | set(
        "p pre blockquote address ul ol li dl dt dd thead tfoot th caption fieldset".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"li", "td", "th"},
    "th": {"li", "td", "th"},
    "tr": {"li", "td", "th", "tr"},
}

# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    """.split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{1000,};?")


@dataclass
class Element:
    """Represents all elements on a page with the same path; ``furniture`` flags boilerplate."""

    token: int
    tag: str
    parent: "Element | None"
    named: bool = False
    furniture: bool = False


@dataclass
class Block:
    """A run of text between block boundaries; ``prose`` is its non-link character count."""

    token: int
    element: Element
    text: str
    prose: int


@dataclass
class Outline:
    """A parsed page. ``elements`` is keyed by start-tag token, with parents before children."""

    tokens: list[int] = field(default_factory=list)
    elements: dict[int, Element] = field(default_factory=dict)
    blocks: list[Block] = field(default_factory=list)

    def totals(self, element_counts: Counter) -> Counter:
        """Roll up per-element counts, keyed by token, into subtree totals."""
        totals = element_counts.copy()
        for element in reversed(self.elements.values()):
            if element.parent and element.token in totals:
                totals[element.parent.token] += totals[element.token]
        return totals

    def titled(self, blocks: list[Block]) -> Counter:
        """Count the non-link ``h1`` characters from ``blocks`` in each element's subtree."""
        return self.totals(
            prose_by_element([b for b in blocks if b.element.tag == "h1"])
        )

    @property
    def content(self) -> list[Block]:
        """The text blocks that the markup does not mark as boilerplate."""
        return [block for block in self.blocks if not block.element.furniture]


def prose_by_element(blocks: list[Block]) -> Counter:
    """Count the non-link characters directly inside each element, keyed by token."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element.token] += block.prose
    return char_counts


def parse(source: str) -> Outline:
    """Parse any text as HTML, ignoring unmatched end tags and closing any unclosed elements."""
    parser, position = _OutlineParser(), 0
    for match in _MARKUP_PATTERN.finditer(source):
        if match.start() > position:
            parser.add_text(source[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.add_text(source[position:])
    return parser.finish()


def _hash_token(path_segment: str, parent: Element, token_type: int) -> int:
    return (
        xxh3_64_intdigest(path_segment.encode(), parent.token) >> 3
    ) * KINDS + token_type


class _OutlineParser:
    def __init__(self):
        self.outline = Outline(elements={0: Element(0, "body", None)})
        self.stack = [(self.outline.elements[0], {})]
        self.open_tags = Counter()
        self.parts = []
        self.linked = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self.parts.append(text)
        self.linked += len(text) * self.in_link

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.parts.append(" ")
        if tag in _VOID_TAGS or tag == "html":
            return
        self.in_link |= tag == "a"
        names, is_hidden = (
            _parse_attributes(attributes)
            if attributes and tag != "body"
            else ([], False)
        )
        is_boilerplate = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_NAMES.isdisjoint(names)
        )
        if tag == "header" or "header" in names:
            is_boilerplate = is_hidden or not self.open_tags["article"]
        if tag in _BLOCK_TAGS:
            while self.stack[-1][0].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._pop()
        if tag in _BLOCK_TAGS or is_boilerplate:
            self._push(tag, names, is_boilerplate)
            if tag == "svg" and attributes.endswith("/"):
                self._pop()

    def end_tag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if self.open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> Outline:
        while len(self.stack) > 1:
            self._pop()
        self._end_block()
        _propagate_boilerplate(self.outline)
        return self.outline

    def _push(self, tag: str, names: list[str], is_boilerplate: bool) -> None:
        self._end_block()
        parent, sibling_counts = self.stack[-1]
        path_segment = " ".join([tag, *names])
        if path_segment in ("div", "td"):
            # Without a class, id or role, only sibling position distinguishes these elements.
            sibling_counts[tag] = sibling_counts.get(tag, 0) + 1
            path_segment = f"{tag} {sibling_counts[tag]}"
        token = _hash_token(path_segment + "!" * is_boilerplate, parent, OPENS)
        if token not in self.outline.elements:
            self.outline.elements[token] = Element(
                token, tag, parent, bool(names), is_boilerplate
            )
        self.outline.tokens.append(token)
        self.stack.append((self.outline.elements[token], {}))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        self._end_block()
        element, _ = self.stack.pop()
        self.outline.tokens.append(element.token + CLOSES)
        self.open_tags[element.tag] -= 1
        self.in_link = False
        return element.tag

    def _end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            element = self.stack[-1][0]
            token = _hash_token(text, element, IS_TEXT)
            self.outline.tokens.append(token)
            self.outline.blocks.append(
                Block(token, element, text, max(len(text) - self.linked, 0))
            )
        self.parts, self.linked = [], 0


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role, and whether it is hidden."""
    names, is_hidden = [], False
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            names += map(str.lower, _NAME_WORD_PATTERN.findall(value))
        is_hidden |= name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        )
    return names, is_hidden


def _propagate_boilerplate(outline: Outline) -> None:
    """Mark all descendants of boilerplate elements as boilerplate.

    A layout element that contains an ``h1`` and most of the page's non-link text has its own flag
    cleared, regardless of its class, id or role.
    """
    text_chars = outline.totals(prose_by_element(outline.blocks))
    title_chars = outline.titled(outline.blocks)
    for token, element in outline.elements.items():
        if (
            title_chars[token]
            and 2 * text_chars[token] > text_chars[0]
            and element.tag in LAYOUT_TAGS
        ):
            element.furniture = False
        if element.parent and element.parent.furniture:
            element.furniture = True
