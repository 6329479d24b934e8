"""A lenient, single-pass, non-recursive HTML parser that extracts block elements and their text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by layout and parsing behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "section summary table tbody tfoot thead tr ul".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_SKIPPED_TAGS = "audio canvas iframe noscript object script select style svg template textarea title video".split()
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS | {"p"}
)

# Tags and class, id or role keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# A class such as `has-sidebar` marks a wrapper, not boilerplate.
_WRAPPER_WORDS = frozenset("has no with without".split())

_TOKEN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.I) for tag in _SKIPPED_TAGS
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. `digest` hashes its subtree's tags and text, ignoring attributes, and is 0 if it has no text."""

    tag: str
    parent: "Element | None"
    is_furniture: bool = False
    digest: int = 0
    content: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A run of text between block tags, with whitespace collapsed."""

    text: str
    owner: Element
    link_chars: int


class Page(NamedTuple):
    """Elements and text blocks in document order, so parents precede their children. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating missing or unmatched end tags. Scripts, styles and comments are skipped."""
    builder, position = _PageBuilder(), 0
    while token := _TOKEN.search(html, position):
        if token.start() > position:
            builder.text(html[position : token.start()])
        position = token.end()
        is_end_tag, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag not in _END_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = (
                end_match.end()
                if (end_match := _END_TAGS[tag].search(html, position))
                else len(html)
            )
    builder.text(html[position:])
    return builder.finish()


class _PageBuilder:
    def __init__(self):
        self._current = Element("", None)
        self._page = Page([self._current], [])
        self._open_tags = [""]
        self._open_counts = Counter()
        self._run = []
        self._link_chars = 0
        self._in_link = False
        # Inline boilerplate being skipped, such as a button: its tag, nesting depth and enclosing element.
        self._muted_tag = None
        self._muted_depth = 0
        self._muted_in = None

    def text(self, raw_text: str) -> None:
        if not self._muted_depth:
            self._run.append(
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._link_chars += self._in_link and len(self._run[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open_tags[-1], ()):
                self._close()
            semantic_tag, is_boilerplate = _classify_element(tag, attributes)
            self._current = Element(semantic_tag, self._current, is_boilerplate)
            self._page.elements.append(self._current)
            self._open_tags.append(tag)
            self._open_counts[tag] += 1
        elif tag == "hr":
            self._end_run()
        elif tag == "br":
            self._run.append(" ")
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif (
            tag not in _NO_CONTENT_TAGS
            and _classify_element(tag, attributes)[1]
            and not attributes.endswith("/")
        ):
            self._muted_tag, self._muted_depth, self._muted_in = tag, 1, self._current
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            if self._open_counts[tag]:
                while self._close() != tag:
                    pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_tag
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Page:
        self._end_run()
        while self._open_tags:
            self._close()
        return self._page

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._page.blocks.append(Block(text, self._current, self._link_chars))
                self._current.content.append(text)
                self._in_link = False
            self._run, self._link_chars = [], 0

    def _close(self) -> str:
        element, self._current = self._current, self._current.parent
        if element.content:
            element.digest = (
                xxh3_64_intdigest("\n".join([element.tag, *element.content]).encode())
                >> 1
                or 1
            )
            if element.parent:
                element.parent.content.append(f" {element.digest}")
        if element is self._muted_in:
            self._muted_depth = 0
        self._open_counts[self._open_tags[-1]] -= 1
        return self._open_tags.pop()


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's semantic tag, based on its role, and whether it is marked as boilerplate or hidden."""
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", ""):
        return "div", True
    if tag == "main" or attr_values.get("role") == "main":
        return "main", False
    # Ignore heading ids, which are usually generated from the heading text.
    attrs_to_check = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    )
    for name in " ".join(attr_values.get(key, "") for key in attrs_to_check).split():
        words = {part.lower() for part in _NAME_PART.findall(name)}
        if words & _BOILERPLATE_WORDS and not words & _WRAPPER_WORDS:
            return "header" if "header" in words else tag, True
    is_article = (
        attr_values.get("role") == "article"
        or attr_values.get("itemprop") == "articleBody"
    )
    return "article" if is_article else tag, tag in _BOILERPLATE_TAGS
