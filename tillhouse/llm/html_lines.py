"""Convert streaming HTML parser events into lines, one per block of text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, count

# Elements that contain prose, or parts of a list or table within it.
PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre "
    "summary ul".split()
)
# Elements that start a new line.
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside body center details dialog div fieldset footer form head header hr html main "
    "menu nav section table tbody td tfoot th thead title tr".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is never part of an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe menu nav noscript object script "
    "select style svg template textarea title video".split()
)
# Keywords in a class, id or role that indicate reader comments or other boilerplate.
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_BOILERPLATE_NAMES = frozenset(["search", "site-header", "top-bar"])
# Generic headers are boilerplate unless inside the main content; title headers count as content.
_HEADER_NAMES = frozenset(["header", "page-header"])
_TITLE_NAMES = frozenset(
    ["article-header", "entry-header", "post-header", "story-header"]
)
# Affixes that mark a name as a modifier, not boilerplate, e.g. "has-sidebar" and "comments-open".
_MODIFIER_PREFIXES = frozenset("category has is no tag with without".split())
_STATE_SUFFIXES = frozenset("closed disabled enabled open".split())
# Maps a start tag to the elements it implicitly closes and the scope boundaries for that search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "main": ({"aside", "footer", "header", "nav"}, set()),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile("&#([0-9]{9,})")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``stop`` (exclusive).

    :ivar kind: the parent's number, tag, classes and id. Used to identify similar siblings.
    :ivar suspect: whether it is suspected boilerplate due to its class, id or role, or is a form.
    :ivar heading: the heading level of this element or its enclosing heading, or 0 if none.
    """

    tag: str
    number: int
    kind: tuple = ()
    first: int = 0
    stop: int = 0
    suspect: bool = False
    for_comments: bool = False
    is_furniture: bool = False
    in_link: bool = False
    in_prose: bool = False
    heading: int = 0


@dataclass(frozen=True)
class Line:
    """A text block, with its non-link character count and the tag count since the previous line."""

    text: str
    plain_chars: int
    tags: int
    is_furniture: bool
    in_prose: bool
    heading: int


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its lines and block elements, with the elements in closing order.

    The page is parsed again if any suspected boilerplate elements turn out to be layout wrappers.
    """
    html = _LONG_CHARREF_PATTERN.sub(_truncate_charref, html)
    parser = _LineParser(html, wrappers=set())
    if wrappers := _wrappers(parser.lines, parser.blocks):
        parser = _LineParser(html, wrappers)
    return parser.lines, parser.blocks


def _truncate_charref(reference: re.Match[str]) -> str:
    """Truncate a numeric character reference to eight significant digits.

    The decoder raises on thousands of digits, and eight already exceed any valid code point.
    """
    return "&#0" + reference[1].lstrip("0")[:8]


def _wrappers(lines: list[Line], blocks: list[Element]) -> set[int]:
    """Find suspected boilerplate with an ``h1`` and most of the text, or an ``h2`` and over 90%."""
    cumulative_chars = [
        0,
        *accumulate(line.plain_chars * (line.heading != 1) for line in lines),
    ]
    cumulative_h1, cumulative_h2 = (
        [0, *accumulate(line.heading == level for line in lines)] for level in (1, 2)
    )

    def is_wrapper(block: Element) -> bool:
        text_fraction = (
            cumulative_chars[block.stop] - cumulative_chars[block.first]
        ) / max(cumulative_chars[-1], 1)
        if cumulative_h1[block.stop] > cumulative_h1[block.first]:
            return text_fraction > 0.5
        has_h2 = cumulative_h2[block.stop] > cumulative_h2[block.first]
        return has_h2 and text_fraction > 0.9 and not block.for_comments

    return {block.number for block in blocks if block.suspect and is_wrapper(block)}


class _LineParser(HTMLParser):
    def __init__(self, html: str, wrappers: set[int]) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks: list[Element] = []
        self._wrappers = wrappers
        self._numbers = count(1)
        self._open = [Element("", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._plain_chars = self._tags = 0
        self._line_is_furniture = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._end_implied(tag)
        elif tag == "br":
            self._pieces.append(" ")
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        element = Element(tag, next(self._numbers), first=len(self.lines))
        element.kind = parent.number, tag, *_get_class_and_id(attributes)
        names = _get_normalized_names(tag, attributes)
        # A header inside the main content holds the title, so it is not boilerplate.
        in_content = (
            self._depths["article"] or self._depths["main"] or names & _TITLE_NAMES
        )
        has_boilerplate_name = any(map(_is_boilerplate_name, names)) or (
            not in_content and names & _HEADER_NAMES
        )
        if (
            has_boilerplate_name or tag == "form"
        ) and element.number not in self._wrappers:
            element.suspect = True
            element.for_comments = not _COMMENT_WORDS.isdisjoint(
                "-".join(names).split("-")
            )
        has_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and in_content
        )
        is_boilerplate = (
            has_boilerplate_tag or element.suspect or _is_hidden(attributes)
        )
        element.is_furniture = parent.is_furniture or is_boilerplate
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.in_prose = parent.in_prose or tag in PROSE_TAGS
        element.heading = _HEADING_LEVELS.get(tag, 0 if tag == "p" else parent.heading)
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in _BLOCK_TAGS:
            self._line_is_furniture = element.is_furniture

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._end(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_furniture == self._line_is_furniture:
            self._pieces.append(data)
            self._plain_chars += 0 if element.in_link else len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while len(self._open) > 1:
            self._end(self._open[-1].tag)

    def _end_implied(self, tag: str) -> None:
        self._end("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            depths = [
                self._depths[name][-1]
                for name in tags_to_close | boundary_tags
                if self._depths[name]
            ]
            nearest_tag = self._open[max(depths, default=0)].tag
            if nearest_tag in tags_to_close:
                self._end(nearest_tag)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and all its open descendants."""
        depth = self._depths[tag][-1] if self._depths[tag] else len(self._open)
        while len(self._open) > depth:
            element, parent = self._open[-1], self._open[-2]
            if element.tag in _BLOCK_TAGS or (
                self._line_is_furniture and not parent.is_furniture
            ):
                self._end_line()
                self._line_is_furniture = parent.is_furniture
                element.stop = len(self.lines)
                self.blocks.append(element)
            self._depths[self._open.pop().tag].pop()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            metadata = (
                self._line_is_furniture,
                self._open[-1].in_prose,
                self._open[-1].heading,
            )
            self.lines.append(Line(text, self._plain_chars, self._tags, *metadata))
            self._tags = 0
        self._pieces, self._plain_chars = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _get_class_and_id(
    attributes: dict[str, str | None],
) -> tuple[str | None, str | None]:
    """Return the class and id attributes.

    If there is a class, trailing digits are stripped from the id so that numbered siblings match.
    """
    classes = attributes.get("class")
    element_id = attributes.get("id")
    return classes, (
        element_id.rstrip("0123456789") if classes and element_id else element_id
    )


def _get_normalized_names(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the classes, id and roles, normalized to kebab-case."""
    if not attributes or tag in ("html", "body", "main"):
        return set()
    # Ignore heading ids, which mirror the heading text rather than describe its role in the page.
    keys = ("class", "role") if tag in _HEADING_LEVELS else ("class", "id", "role")
    names = " ".join(attributes.get(key) or "" for key in keys).split()
    return {"-".join(re.findall("[A-Z]?[a-z]+|[A-Z]+", name)).lower() for name in names}


def _is_boilerplate_name(name: str) -> bool:
    words = name.split("-")
    if _BOILERPLATE_WORDS.isdisjoint(words):
        return name in _BOILERPLATE_NAMES
    return words[0] not in _MODIFIER_PREFIXES and words[-1] not in _STATE_SUFFIXES
