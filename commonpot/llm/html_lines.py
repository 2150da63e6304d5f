"""Extract visible HTML text as one line per block and classify each line by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple


class LineRole(IntEnum):
    """Markup-based classification of a line: prose, undetermined or boilerplate (`FURNITURE`)."""

    PROSE = 0
    UNMARKED = 1
    FURNITURE = 2


class _PageRegion(IntEnum):
    PAGE = 0
    CONTENT = 1
    ARTICLE = 2
    FURNITURE = 3


# HTML tags grouped by parsing and layout behavior.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header "
    "hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_CLOSED_BY_SIBLING = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
}

# Tags and class, id or role keywords that identify boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "search share sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Modifier classes such as `has-sidebar` or `tag-cookies` do not indicate the element's own role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NON_RENDERED_END_RES = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.I)
    for tag in _NON_RENDERED_TAGS
}
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _Element(NamedTuple):
    tag: str
    zone: _PageRegion
    block: str
    in_prose: bool
    in_link: bool


def extract_lines(html: str) -> list[tuple[str, LineRole]]:
    """Return each text block and its role, with HTML entities decoded and whitespace collapsed.

    Accepts malformed HTML: unmatched end tags are ignored and unclosed elements end with their
    parent.
    """
    parser, pos = _PageParser(), 0
    while markup := _MARKUP_RE.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in _NON_RENDERED_END_RES and not attributes.endswith("/"):
            pos = _NON_RENDERED_END_RES[tag].search(html, pos).end()
        else:
            parser.open(tag, attributes)
    parser.add_text(html[pos:])
    parser.end_line()

    has_article = any(
        element.zone == _PageRegion.ARTICLE for _, element in parser.lines
    )
    return [
        (text, _classify_line(element, has_article)) for text, element in parser.lines
    ]


def _classify_line(element: _Element, has_article: bool) -> LineRole:
    if element.zone == _PageRegion.FURNITURE or (
        has_article and element.zone != _PageRegion.ARTICLE
    ):
        return LineRole.FURNITURE
    if element.zone == _PageRegion.PAGE:
        is_menu_entry = element.in_link and element.block not in _HEADING_TAGS
        return LineRole.FURNITURE if is_menu_entry else LineRole.UNMARKED
    return LineRole.PROSE if element.in_prose else LineRole.UNMARKED


class _PageParser:
    """Track the stack of open elements and collect each line with its containing element."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, _Element]] = []
        self._stack = [_Element("", _PageRegion.PAGE, "", False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder: _Element | None = None

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text))
        self._pieces.append(text)
        # A line counts as a link only if all of its text is inside links.
        if text.strip() and (self._holder is None or self._holder.in_link):
            self._holder = self._stack[-1]

    def end_line(self) -> None:
        if self._holder:
            self.lines.append((" ".join("".join(self._pieces).split()), self._holder))
        self._pieces, self._holder = [], None

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            current_block = self._stack[-1].block
            if (
                current_block == "p"
                or current_block in _CLOSED_BY_SIBLING.get(tag, "").split()
            ):
                self.close(current_block)
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._stack[-1]
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        region = (
            parent.zone if in_code else _classify_region(tag, attributes, parent.zone)
        )
        if region == _PageRegion.FURNITURE != parent.zone:
            self.end_line()
        block = tag if tag in _BLOCK_TAGS else parent.block
        in_prose = parent.in_prose or tag in _PROSE_TAGS
        in_link = parent.in_link or tag == "a"
        self._stack.append(_Element(tag, region, block, in_prose, in_link))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_tags[tag]:
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            if (
                element.tag in _BLOCK_TAGS
                or element.zone == _PageRegion.FURNITURE != self._stack[-1].zone
            ):
                self.end_line()
            if element.tag == tag:
                return


def _classify_region(
    tag: str, attributes: str, parent_region: _PageRegion
) -> _PageRegion:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    if "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", "")):
        return _PageRegion.FURNITURE
    if (
        tag == "main"
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    ):
        return _PageRegion.ARTICLE
    if parent_region == _PageRegion.FURNITURE or tag in ("html", "body"):
        return parent_region
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    filtered_names = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    keywords = (
        set() if tag in _HEADING_TAGS else set(re.findall("[a-z]+", filtered_names))
    )
    markers = keywords & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    # A header inside an article contains its title, so it is not boilerplate.
    if markers and not (markers == {"header"} and parent_region == _PageRegion.ARTICLE):
        return _PageRegion.FURNITURE
    if tag == "article":
        return _PageRegion.ARTICLE
    return (
        max(parent_region, _PageRegion.CONTENT)
        if keywords & _CONTENT_KEYWORDS
        else parent_region
    )
