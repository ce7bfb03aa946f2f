"""Parse HTML into lines of visible text, each with a reference to its source element.

The parser tolerates malformed HTML: end tags may be missing or unmatched, and the page may be truncated anywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Layout containers that divide a page into sections.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section".split()
)

# Elements that begin and end a line.
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    HEADINGS,
    "address blockquote body br caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre "
    "summary table tbody td tfoot th thead tr ul".split(),
)

# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# End tag patterns for raw text elements, whose content is neither markup nor visible text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer discussion footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Class or id keywords that mark content on pages without semantic elements.
_CONTENT_KEYWORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Modifier classes, which describe an element's features or topic rather than its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)-\S*")

# Captures a decimal character reference without leading zeros, truncating values already beyond the Unicode range.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. The fields from ``hidden`` onward are final only after the whole page is parsed."""

    name: str
    parent: Element | None
    classes: str = ""
    # The nearest enclosing block, which may be the element itself.
    block: Element | None = None
    in_link: bool = False
    # The outermost enclosing article, falling back to the element marked as the page's main content.
    landmark: Element | None = None
    # Whether it is inside a landmark, a section or an element with a content keyword. Headers there aren't page headers.
    in_text: bool = False
    # `hidden` is definite boilerplate. `suspect` only matches a name that main content wrappers can also have.
    hidden: bool = False
    suspect: bool = False
    holds_title: bool = False
    holds_blocks: bool = False
    chars: int = 0
    # The nearest container and the container nesting depth. Table cells that contain blocks count as containers.
    area: Element | None = None
    depth: int = 0


class Line(NamedTuple):
    """The whitespace-normalised text of one block, its link density, and the element it starts in."""

    text: str
    link_share: float
    element: Element


def extract_visible_lines(html: str) -> list[Line]:
    """Return a page's lines in order, excluding menus, headers, footers, sidebars, ads, forms and comments."""
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        tag = (match["name"] or "").lower()
        if match["end"]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not match["attributes"].endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_match.end() if end_match else len(html)
        elif tag:
            parser.open(tag, match["attributes"])
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        root = Element("", None)
        root.block = root.area = root
        self.elements, self.current = [root], root
        self.open_names: Counter[str] = Counter()
        self.lines: list[Line] = []
        self.parts: list[tuple[str, Element]] = []

    def add_text(self, text: str) -> None:
        if text:
            self.parts.append(
                (
                    (
                        unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    self.current,
                )
            )

    def open(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self.current.block.name, ()):
            self.close(self.current.block.name)
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag in _VOID_TAGS or (
            attributes[-2:] in ("/", " /", '"/', "'/") and tag not in _BLOCK_TAGS
        ):
            return
        self.current = _build_element(tag, attributes, self.current)
        self.elements.append(self.current)
        self.open_names[tag] += 1

    def close(self, tag: str) -> None:
        if tag in HEADINGS and self.current.block.name in HEADINGS:
            tag = self.current.block.name
        if tag in _BLOCK_TAGS:
            self._end_line()
        remaining = max(self.open_names[tag] - 1, 0)
        while self.open_names[tag] > remaining:
            if self.current.name in _BLOCK_TAGS:
                self._end_line()
            self.open_names[self.current.name] -= 1
            self.current = self.current.parent

    def finish(self) -> list[Line]:
        """Return the visible lines, dropping suspected boilerplate unless it wraps the title and most of the text."""
        self._end_line()
        root, *elements = self.elements
        for element in reversed(elements):
            element.parent.holds_title |= element.holds_title
            if element.holds_title or not element.suspect:
                element.parent.chars += element.chars
        for element in elements:
            wraps_page = element.holds_title and 2 * element.chars > root.chars
            element.hidden |= element.parent.hidden or (
                element.suspect and not wraps_page
            )
            is_container = element.name in _CONTAINER_TAGS or (
                element.name == "td" and element.holds_blocks
            )
            element.area, element.depth = (
                element if is_container else element.parent.area
            ), element.parent.depth + is_container
        return [line for line in self.lines if not line.element.hidden]

    def _end_line(self) -> None:
        parts, self.parts = [part for part in self.parts if not part[1].hidden], []
        text = " ".join("".join(fragment for fragment, _ in parts).split())
        if text:
            sizes = [(len(fragment.strip()), element) for fragment, element in parts]
            link_share = sum(size for size, element in sizes if element.in_link) / sum(
                size for size, _ in sizes
            )
            first_element = next(element for size, element in sizes if size)
            first_element.chars += round(len(text) * (1 - link_share))
            self.lines.append(Line(text, link_share, first_element))


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    element = Element(tag, parent, attrs.get("class", ""))
    element.block = element if tag in _BLOCK_TAGS else parent.block
    parent.block.holds_blocks |= tag in _BLOCK_TAGS
    element.in_link = parent.in_link or (tag == "a" and "href" in attrs)

    is_main = "main" in (tag, role)
    in_article = parent.landmark is not None and parent.landmark.name == "article"
    element.landmark = (
        element if (is_main or tag == "article") and not in_article else parent.landmark
    )

    names = _MODIFIER_CLASS.sub(
        "",
        (
            element.classes
            if tag in HEADINGS
            else f"{element.classes} {attrs.get('id', '')}"
        ),
    )
    tokens = {token.lower().rstrip("0123456789") for token in _NAME_WORD.findall(names)}
    if tag in ("html", "body"):
        tokens.clear()
    element.in_text = parent.in_text or bool(
        element.landmark or tag == "section" or tokens & _CONTENT_KEYWORDS
    )
    # Only the page header is boilerplate, since an article header contains the headline.
    is_page_header = not element.in_text and (
        tag == "header" or tokens - {"site", "page", "main"} == {"header"}
    )
    has_boilerplate_keyword = not is_main and not _BOILERPLATE_KEYWORDS.isdisjoint(
        tokens
    )
    # Treat a nested article as a user comment on the outer one.
    element.suspect = (
        has_boilerplate_keyword or tag == "form" or (tag == "article" and in_article)
    )
    element.hidden = (
        parent.hidden
        or is_page_header
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (has_boilerplate_keyword and tag not in _BLOCK_TAGS)
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    element.holds_title = (is_main or tag == "h1") and not element.hidden
    return element
