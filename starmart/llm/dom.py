"""Parse an HTML page into a tree of block elements and the visible text blocks they contain.

Inline markup is flattened. Plain paragraphs, headings and list items are merged into their parent
element, so the tree does not depend on how many of them a page has. Parsing takes linear time on
any input: unclosed elements are closed with their parent, and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

TEXT_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
GROUP_TAGS = frozenset(
    "details dl figure hgroup ol section table tbody td tfoot th thead tr ul".split()
)
PROSE_TAGS = TEXT_TAGS | GROUP_TAGS - {"td", "tr"}
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (
    TEXT_TAGS
    | GROUP_TAGS
    | BOILERPLATE_TAGS
    | {"article", "center", "div", "fieldset", "main"}
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not part of the visible page content.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLICITLY_CLOSED_TAGS["tr"] = ("td", "th", "tr")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | [!?][^>]*+>?
          | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
          | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as "has-sidebar" and "tag-cookies" do not identify the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_WORD = re.compile(r"[a-z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A tree node. ``label`` is its tag followed by the words in its class, id and role."""

    parent: int
    label: str
    in_article: bool = False
    is_furniture: bool = False

    @property
    def is_article(self) -> bool:
        """Whether this node is itself an ``<article>`` element."""
        return self.label.partition(" ")[0] == "article"

    @property
    def is_plain(self) -> bool:
        """Whether this is a list, table or section whose label has no class, id or role words."""
        return self.label in GROUP_TAGS

    @property
    def is_prose(self) -> bool:
        """Whether this tag is used for article content rather than page layout."""
        return self.label.partition(" ")[0] in PROSE_TAGS


class Block(NamedTuple):
    """A run of text in the element at index ``element``. ``linked`` is the number of characters inside links."""

    element: int
    text: str
    linked: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (root at index 0, parents before children) and the text blocks in document order."""
    builder, pos = _TreeBuilder(), 0
    html = html.removeprefix("\ufeff")
    for markup in _MARKUP.finditer(html):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        _, slash, tag, attributes = markup.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.elements, builder.blocks


class _OpenElement(NamedTuple):
    tag: str
    element: int
    is_silent: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element(-1, "body")]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[str] = []
        self._linked = 0
        self._in_link = self._has_main = False

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_silent:
            self._runs.append(
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
            )
            self._linked += len(text) * self._in_link

    def end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                self.blocks.append(
                    Block(self._stack[-1].element, text, min(self._linked, len(text)))
                )
            self._runs, self._linked = [], 0

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.end_block()
            return
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text.lower())
        }
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag == "a":
            self._in_link = "href" in attributes
        if tag in BLOCK_TAGS:
            self.end_block()
            while self._stack[-1].tag in ("p", *IMPLICITLY_CLOSED_TAGS.get(tag, ())):
                self._pop()
            self._push(tag, self._element_for(tag, attributes), is_hidden)
        elif (is_hidden or self._open_tags[tag]) and not attribute_text.endswith("/"):
            self._push(tag, self._stack[-1].element, is_hidden)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in BLOCK_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _push(self, tag: str, element: int, is_hidden: bool) -> None:
        self._stack.append(
            _OpenElement(tag, element, is_hidden or self._stack[-1].is_silent)
        )
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _element_for(self, tag: str, attributes: dict[str, str]) -> int:
        parent = self._stack[-1].element
        names = (
            " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        words = set(_WORD.findall(_MODIFIER_CLASS.sub("", names))) if names else set()
        is_main = tag == "main" or attributes.get("role") == "main"
        in_article = self.elements[parent].in_article or is_main or tag == "article"
        if not self._has_main and (is_main or tag == "h1" and in_article):
            self._clear_wrappers()
        if tag in TEXT_TAGS and not words:
            return parent
        markers = words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
        # A header inside an article contains its title, so it is not boilerplate.
        is_boilerplate = (
            bool(markers - {"header"} if in_article else markers) and not is_main
        )
        self.elements.append(
            Element(parent, " ".join([tag, *sorted(words)]), in_article, is_boilerplate)
        )
        return len(self.elements) - 1

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on all ancestors of the main content, regardless of their labels."""
        self._has_main = True
        for ancestor in self._stack:
            self.elements[ancestor.element].is_furniture = False
