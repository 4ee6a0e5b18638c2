"""Parse HTML into lines of visible text using the standard library's event-based parser.

Each line holds the text of one block, regardless of line wrapping in the source. It also records
its tag count, link statistics and enclosing element.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html.parser import HTMLParser
from string import digits

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Void tags (no end tag), inline tags, and tags whose content is not rendered as page text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math mi mn "
    "mo mrow nobr picture q rp rt ruby s samp small span strike strong sub sup time tt u "
    "var".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas datalist dialog iframe noembed noframes noscript object script select "
    "style svg template textarea title video".split()
)
_PAGE_TAGS = {"html", "head", "body"}
# Open elements that each start tag implicitly closes. Any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Keywords in tag names, classes, ids and roles that identify boilerplate around the article.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager pagination toolbar "
    "footer foot contentinfo copyright legal disclaimer "
    "aside sidebar side complementary rail widget related recommended popular trending "
    "notice notices alert alertdialog dialog banner cookie cookies consent gdpr modal overlay "
    "popup form search login signup subscribe newsletter paywall share sharing social tags byline "
    "comment comments commentlist discussion disqus reply replies respond responses".split()
)
_HEADER_WORDS = {"header", "masthead", "topbar"}
# Classes with these prefixes are modifiers (e.g. "has-sidebar") and do not indicate a role.
_MODIFIER_WORDS = {"has", "no", "with", "without", "is", "tag", "category"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_MARKUP = re.compile(r"<[a-zA-Z/!?][^>]*|<!--.*", re.DOTALL)
# A numeric entity long enough to exceed Python's digit limit for integer conversion.
_OVERSIZED_ENTITY = re.compile(r"&#\d{640,};?")


class Role(Enum):
    """The role of an element, inferred from its tag and attributes."""

    PLAIN = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()
    HIDDEN = auto()


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning lines ``[start, end)``. The root element has no parent."""

    tag: str
    names: str
    role: Role
    parent: "Element | None"
    start: int
    end: int = 0
    has_end_tag: bool = False

    @property
    def kind(self) -> tuple[str, str]:
        """The signature shared by elements generated from the same part of a page template."""
        return self.tag, self.names

    def outwards(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Line:
    """The text of one block, with the number of tags parsed since the previous line."""

    text: str
    link_chars: int
    n_links: int
    n_tags: int
    element: Element


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and its non-empty elements that have a role, innermost first."""
    html = html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    # HTMLParser raises on both. Treat them as browsers do: an invalid character and a comment.
    html = _OVERSIZED_ENTITY.sub("\N{REPLACEMENT CHARACTER}", html).replace(
        "<![", "<! ["
    )
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.notable


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.notable: list[Element] = []
        self._element = Element("body", "", Role.PLAIN, None, 0)
        self._open_tags = Counter()
        self._hidden_depth = 0
        self._link_holder: Element | None = None
        self._parts: list[str] = []
        self._link_chars = self._n_links = self._n_tags = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._n_tags += 1
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._hidden_depth:
                self._break_line(for_good=tag == "hr" or self._after_break)
            return
        if tag in _PAGE_TAGS:
            return
        names, role = _describe(tag, attrs)
        if tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS:
            self._end_line()
            while self._element.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_element()
        if self._hidden_depth or role is Role.HIDDEN:
            self._hidden_depth += 1
        elif tag in _INLINE_TAGS:
            if tag == "a" and any(name == "href" for name, _ in attrs):
                self._link_holder = self._element
                self._n_links += 1
            return
        self._element = Element(tag, names, role, self._element, len(self.lines))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open_tags.get(tag):
            while self._element.tag != tag:
                self._close_element()
            self._element.has_end_tag = True
            self._close_element()
        elif tag == "a":
            self._link_holder = None
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._hidden_depth:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._link_holder:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        if _TRUNCATED_MARKUP.fullmatch(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._element.parent:
            self._close_element()
        self._end_line()
        self._element.end = len(self.lines)

    def _break_line(self, for_good: bool) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as the end of a block."""
        self._parts.append(" ")
        self._after_break = True
        if for_good:
            self._end_line()

    def _close_element(self) -> None:
        element = self._element
        self._end_line()
        element.end = len(self.lines)
        if self._hidden_depth:
            self._hidden_depth -= 1
        elif element.role is not Role.PLAIN and element.start < element.end:
            self.notable.append(element)
        if self._link_holder is element:
            self._link_holder = None
        self._open_tags[element.tag] -= 1
        self._element = element.parent

    def _end_line(self) -> None:
        if self._parts and not self._hidden_depth:
            if text := " ".join("".join(self._parts).split()):
                line = Line(
                    text, self._link_chars, self._n_links, self._n_tags, self._element
                )
                self.lines.append(line)
                self._n_tags = 0
            self._parts, self._link_chars, self._n_links = [], 0, 0


def _describe(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[str, Role]:
    """Return an element's concatenated class, id, role and itemprop values, and its ``Role``."""
    names = ""
    for name, value in attrs:
        # A heading's id is usually a slug of its text, so it does not indicate a role.
        if name in ("class", "role", "itemprop") or (
            name == "id" and tag not in HEADINGS
        ):
            names += f" {value or ''}"
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE.search(value or "")
        ):
            return names, Role.HIDDEN
    return names, _classify_role(tag, names)


@lru_cache(maxsize=1 << 14)
def _classify_role(tag: str, names: str) -> Role:
    if tag in _NON_CONTENT_TAGS:
        return Role.HIDDEN
    full_names = [tag, *names.split()]
    words = set()
    for name in full_names:
        parts = [part.lower().rstrip(digits) for part in _NAME_WORD.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(parts[:1]):
            words.update(parts)
    if tag in _INLINE_TAGS:
        return Role.HIDDEN if words & _ADVERT_WORDS else Role.PLAIN
    if tag == "main":
        return Role.MAIN
    if words & _BOILERPLATE_WORDS:
        return Role.FURNITURE
    if words & _HEADER_WORDS:
        return Role.HEADER
    if "article" in full_names or "articleBody" in full_names:
        return Role.ARTICLE
    return Role.MAIN if "main" in full_names else Role.PLAIN
