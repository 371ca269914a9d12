"""Lenient HTML parser that extracts text blocks and the layout tree containing them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*>?
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{30,};?")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LAYOUT_TAGS = set(
    "article aside div dl footer form header main nav ol section table td ul".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _LAYOUT_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote caption center dd details dt figcaption figure hr li p pre summary "
        "th tr".split()
    )
)
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form label menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr "
    "login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar".split()
)


@dataclass
class LayoutNode:
    """A container in the layout tree. Paragraphs and similar blocks are its direct content."""

    parent: int
    tag: str
    names: str = ""
    is_chrome: bool = False
    in_article: bool = False
    has_headline: bool = False
    style: list[str] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0

    @property
    def chars(self) -> int:
        return sum(map(len, self.blocks))


class Layout:
    """The layout tree and text blocks of a parsed page.

    ``branches`` lists parents before children, and ``blocks`` holds (branch index, text) pairs
    in document order. Character references are decoded, and whitespace and ``<br>`` within a
    block collapse to one space. Missing end tags are inferred and unmatched ones are ignored.
    """

    def __init__(self, html: str):
        self.branches = [LayoutNode(-1, "body")]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("", 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._in_link = False

        html = _OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff"))
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text:
            self._pieces.append(unescape(text))
            if self._in_link:
                self.branches[self._open[-1][1]].link_chars += len(
                    self._pieces[-1].strip()
                )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((self._open[-1][1], text))
            self.branches[self._open[-1][1]].blocks.append(text)
        self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = True
        elif tag == "br":
            self._pieces.append(" ")
        if tag not in _BLOCK_TAGS and (
            tag not in _BOILERPLATE_TAGS or attributes.endswith("/")
        ):
            return
        self._end_block()
        if tag in _BLOCK_TAGS:
            self._end("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._open[-1][0])
        if tag not in _VOID_TAGS:
            self._open.append((tag, self._branch_for(tag, attributes)))
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or self._open_tags[tag]:
            self._end_block()
        if self._open_tags[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open.pop()[0]
                self._open_tags[closed_tag] -= 1

    def _branch_for(self, tag: str, attributes: str) -> int:
        """Return an element's branch index, adding a branch for layout or boilerplate elements."""
        parent_idx = self._open[-1][1]
        parent = self.branches[parent_idx]
        parent.style.append(tag)
        parent.has_headline |= tag == "h1"
        attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
        labels = " ".join(attrs.get(key, "") for key in ("id", "class", "role"))
        names = [name.lower() for name in _NAME_PART.findall(labels)]
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or "hidden" in attrs
            or "display:none" in attrs.get("style", "").lower().replace(" ", "")
            or (
                tag not in _HEADING_TAGS and not _BOILERPLATE_KEYWORDS.isdisjoint(names)
            )
            or ("header" in (tag, *names) and not parent.in_article)
        )
        is_article = tag in ("article", "main")
        if not (
            is_boilerplate
            or is_article
            or (tag in _LAYOUT_TAGS and (names or not parent.in_article))
        ):
            return parent_idx
        in_article = parent.in_article or is_article
        self.branches.append(
            LayoutNode(parent_idx, tag, " ".join(names), is_boilerplate, in_article)
        )
        return len(self.branches) - 1
