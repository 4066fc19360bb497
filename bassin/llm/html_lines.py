"""Convert HTML to lines of text, with blank lines representing the distance between blocks in the DOM.

Each text block becomes one line. Boilerplate elements, identified by tag, role, class or id, are
removed along with their text. Malformed markup is parsed leniently, in linear time.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    |<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# HTML tag categories. Paragraphs hold body text, wrappers group it, and containers define the page layout.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary td th".split()
)
_WRAPPER_TAGS = frozenset(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div fieldset footer form header html main nav section".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _WRAPPER_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Boilerplate is identified by tag, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright foot footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Words indicating that a class describes a layout or topic rather than boilerplate, e.g. "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with without".split())


class Line(NamedTuple):
    """A text block. `plain_chars` excludes link text; `in_article` is whether the markup labels it as article content."""

    text: str
    plain_chars: int
    in_article: bool


BLANK_LINE = Line("", 0, False)


class _Element(NamedTuple):
    """An open element and the parser state that applies to its text."""

    tag: str = ""
    block: str = ""
    depth: int = 0
    furniture: str | None = None
    in_article: bool = False
    in_link: bool = False
    position: int = -1


def extract_page_lines(html: str) -> list[Line]:
    """Return the page's text blocks in document order. Blocks are separated by one blank line per container
    closed or opened between them, plus one if either block is a paragraph.

    A class such as "content-sidebar-wrap" can cause the article to be misclassified as boilerplate. If no headline
    or article text remains, the page is reparsed, ignoring the class and id of the article headline's ancestors.
    """
    page = _read(html)
    if (
        page.around_headline
        and not page.shows_headline
        and not any(line.in_article for line in page.lines)
    ):
        page = _read(html, page.around_headline)
    return page.lines


def _read(html: str, exempt_positions: frozenset[int] = frozenset()) -> "_Page":
    """Parse the page, ignoring the class and id of elements that start at `exempt_positions`."""
    page, cursor = _Page(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        page.add_text(html[cursor : markup.start()])
        cursor = markup.end()
        if markup["end"]:
            page.close(markup["tag"].lower())
        elif markup["tag"]:
            page.open(
                markup["tag"].lower(),
                markup["attributes"],
                markup.start(),
                markup.start() not in exempt_positions,
            )
    page.add_text(html[cursor:])
    page.end_line()
    return page


class _Page:
    def __init__(self):
        self.lines: list[Line] = []
        self.around_headline: frozenset[int] = frozenset()
        self.shows_headline = False
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._plain_chars = 0
        self._owner = self._previous_owner = self._open[0]
        self._least_depth = 0

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not element.furniture:
            # Truncate numeric references that may be too long to parse. At eight digits they are still invalid code points.
            text = (
                unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(text)
            self._owner = element
            if not element.in_link or element.block in _HEADING_TAGS:
                self._plain_chars += len(text.strip())

    def open(
        self, tag: str, attributes: str, position: int, use_class_and_id: bool
    ) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_line()
        if tag in _BLOCK_TAGS:
            self._pop("p")
            while self._open[-1].block in _IMPLIED_END_TAGS.get(tag, "").split():
                self._pop(self._open[-1].block)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            parsed = (
                _parse_attributes(attributes)
                if use_class_and_id
                else _parse_attributes(attributes) | {"class": "", "id": ""}
            )
            self._open.append(
                _create_child_element(self._open[-1], tag, parsed, position)
            )
            self._open_tags[tag] += 1
        if tag == "h1":
            self.shows_headline |= not self._open[-1].furniture
            if self._open[-1].in_article and not self.around_headline:
                self.around_headline = frozenset(
                    element.position for element in self._open
                )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_line()
        self._pop(tag)

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            previous = self._previous_owner
            current = self._owner
            gap = max(0, previous.depth - self._least_depth) + max(
                0, current.depth - self._least_depth
            )
            gap += previous.block in _PARAGRAPH_TAGS or current.block in _PARAGRAPH_TAGS
            self.lines += [BLANK_LINE] * gap
            self.lines.append(
                Line(text, min(self._plain_chars, len(text)), current.in_article)
            )
            self._previous_owner, self._least_depth = current, min(
                current.depth, self._open[-1].depth
            )
        self._parts, self._plain_chars = [], 0

    def _pop(self, tag: str) -> None:
        """Close the innermost `tag` element and its open descendants. Unmatched end tags are ignored."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1
        self._least_depth = min(self._least_depth, self._open[-1].depth)


def _parse_attributes(attributes: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str], position: int
) -> _Element:
    is_main = "main" in (tag, attributes.get("role"))
    is_article = (
        is_main
        or "article" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    )
    # Some sites wrap the whole page in a form, or leave their header or nav unclosed.
    resets_boilerplate = is_main or (
        is_article and parent.furniture in ("form", "header", "nav")
    )
    boilerplate_tag = None if resets_boilerplate else parent.furniture
    if not is_main and _is_boilerplate(tag, attributes, parent):
        boilerplate_tag = tag
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        parent.depth + (tag in _CONTAINER_TAGS),
        boilerplate_tag,
        parent.in_article or is_article,
        (tag == "a" and "href" in attributes) or (parent.in_link and not is_article),
        position,
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], parent: _Element) -> bool:
    """Return whether an element is boilerplate. Headers only count outside articles, as an article's holds its title."""
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not parent.in_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    # Heading ids are generated from the heading text, and classes in code blocks come from syntax highlighting.
    ignore_class_and_id = tag in _HEADING_TAGS or parent.block == "pre"
    names = (
        ""
        if ignore_class_and_id
        else f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    word_sets = (
        {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
        for name in names.split()
    )
    words = set().union(
        *(word_set for word_set in word_sets if not word_set & _QUALIFIERS)
    )
    return bool(
        words & _BOILERPLATE_KEYWORDS
        or ("header" in words and not parent.in_article)
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
