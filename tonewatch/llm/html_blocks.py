"""Parse possibly malformed HTML into text blocks and their ancestor elements in a single pass."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can contain a whole article, and the other elements that start a new text block.
CONTAINER_TAGS = frozenset("article main section div td center form".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th figure"
        " figcaption details summary hgroup header footer nav aside menu dialog fieldset".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Implied tags, and inline formatting tags, which are often unclosed or misnested.
_IGNORED_TAGS = frozenset("html head body b i u s em strong font".split())
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog form fieldset".split())
_CONTROL_TAGS = frozenset(
    "button select label template svg object video audio canvas".split()
)
# For elements with an optional end tag: the open elements that they implicitly close, and the
# scope boundaries that stop the search.
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo"
    " banner nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar"
    " masthead footer foot contentinfo copyright sidebar side aside rail complementary widget"
    " related recommended trending comment comments reply replies respond disqus discussion"
    " cookie cookies consent gdpr notice alert popup modal dialog overlay paywall newsletter"
    " subscribe signup login search share sharing social byline tags".split()
)
_HEADER_KEYWORDS = frozenset(["header", "head"])
# A class that starts with one of these describes a state or a topic, not a part of the page.
_MODIFIER_PREFIX_PATTERN = re.compile(
    r"(?:has|no|with|without|is|tag|category|author)[-_]"
)

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)
      | (<?[^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Stripped before the cached tag lookup, since href differs for nearly every link.
_HREF_PATTERN = re.compile(r'href="[^"]*+"')
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# No code point has this many digits, and Python rejects very long integer strings.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``path`` hashes the tags and digit-stripped classes from the root.

    ``furniture`` is true if its tag or attributes mark it as boilerplate, and ``blocks`` holds
    the indices of the text blocks it contains.
    """

    tag: str
    parent: "Element | None"
    path: int
    furniture: bool
    is_header: bool
    is_named: bool
    blocks: range


@dataclass(slots=True)
class Block:
    text: str
    link_characters: int
    element: Element


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements in preorder, starting at the root, and the blocks in document order."""
    parser = _BlockParser()
    for _, slash, tag, attributes, text in _TOKEN_PATTERN.findall(html):
        if text:
            parser.add_text(text)
        elif slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.finish()
    return parser.elements, parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.elements = [Element("body", None, 0, False, False, False, range(0))]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        # Stack of open (tag, hides_text) pairs, and each tag's indices in that stack.
        self._stack: list[tuple[str, bool]] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._hiding = 0
        self._parts: list[str] = []
        self._link_characters = 0

    def add_text(self, text: str) -> None:
        if self._hiding:
            return
        if "&" in text:
            text = unescape(
                _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._parts.append(text)
        if self._places["a"]:
            self._link_characters += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        is_block = tag in _BLOCK_TAGS
        if (
            tag in _VOID_TAGS
            or tag in _IGNORED_TAGS
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        self._close_implied(tag)
        name, is_hidden, is_boilerplate, is_header = _classify_tag(
            tag, _HREF_PATTERN.sub("", attributes)
        )
        # Syntax highlighting uses classes such as "comment" that do not indicate boilerplate.
        in_code = self._places["code"] or self._places["pre"]
        hides_text = is_hidden or (is_boilerplate and not is_block and not in_code)
        if is_block:
            self._end_block()
            path = (
                xxhash.xxh64_intdigest(f"{tag}.{name}".encode(), self._current.path)
                >> 1
            )
            span = range(len(self.blocks), len(self.blocks))
            element = Element(
                tag, self._current, path, is_boilerplate, is_header, bool(name), span
            )
            self.elements.append(element)
            self._current = element
        self._places[tag].append(len(self._stack))
        self._stack.append((tag, hides_text))
        self._hiding += hides_text

    def close(self, tag: str) -> None:
        stack_index = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        if stack_index >= 0:
            self._close_from(stack_index)
        elif tag in ("p", "br"):
            self._end_block()

    def finish(self) -> None:
        self._close_from(0)
        self._end_block()
        self.elements[0].blocks = range(len(self.blocks))

    def _close_implied(self, tag: str) -> None:
        if tag in _IMPLICIT_CLOSE_RULES:
            close_index, scope_index = map(self._innermost, _IMPLICIT_CLOSE_RULES[tag])
            if close_index > scope_index:
                self._close_from(close_index)
        if tag in _BLOCK_TAGS and self._current.tag == "p":
            self.close("p")

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._places[tag][-1] for tag in tags if self._places[tag]], default=-1
        )

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            tag, hides_text = self._stack.pop()
            self._places[tag].pop()
            self._hiding -= hides_text
            if tag in _BLOCK_TAGS:
                self._end_block()
                self._current.blocks = range(
                    self._current.blocks.start, len(self.blocks)
                )
                self._current = self._current.parent

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(text, self._link_characters, self._current))
            self._parts, self._link_characters = [], 0


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """Return a tag's normalised class or id, and whether it is hidden, boilerplate or a header."""
    hyphenated = re.sub("(?<=[a-z])(?=[A-Z])", "-", attributes).lower()
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE_PATTERN.findall(hyphenated)
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not _MODIFIER_PREFIX_PATTERN.match(name)
    ]
    # Ignore heading ids, which are usually generated from the heading text.
    identifier = "" if tag in HEADING_TAGS else attrs.get("id", "")
    words = set(
        re.findall("[a-z]+", " ".join([*classes, identifier, attrs.get("role", "")]))
    )
    is_hidden = (
        tag in _CONTROL_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    )
    name = ".".join(
        sorted({re.sub(r"\d+", "", name) for name in classes or [identifier]})
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
    return (
        name,
        is_hidden,
        is_boilerplate,
        tag == "header" or not words.isdisjoint(_HEADER_KEYWORDS),
    )
