"""Splits a web page into the leaf blocks of its DOM tree, each annotated with the page regions of its ancestors."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard HTML elements that are void, inline, or never rendered as text.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INLINE_TAGS = _name_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp"
    " small source span strike strong sub sup time tt u var wbr"
)
_HIDDEN_TAGS = _name_set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video"
)

# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
    "body": _name_set("head"),
}

# Page regions and the keywords that commonly identify them in tags, roles, classes and ids.
REGIONS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle adslot promo promoted sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice notification paywall popup",
    "form": "form login newsletter search signin signup subscribe subscription",
    "extras": "byline meta popular recommended related share sharing social tags trending",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination toolbar topnav",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "footer": "colophon contentinfo copyright foot footer legal",
    "header": "banner header masthead topbar",
    "article": "article entry post story",
    "content": "content main",
}
MAIN_REGIONS = ("article", "content")

_REGION_BY_KEYWORD = {
    word: region for region, words in REGIONS.items() for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Classes such as has-sidebar or tag-cookies describe the page's state or topic rather than the element.
_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|and|tag|category)[-_]\S*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile(r"<[A-Za-z/!]")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``regions`` holds the distinct regions of the element and its ancestors, innermost last."""

    tag: str
    parent: "Element | None"
    regions: tuple[str, ...]


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    link_chars: int


class _OpenTag(NamedTuple):
    """An open tag, the block-level element that contains its text, and whether that text is visible."""

    tag: str
    element: Element
    shown: bool


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the runs of visible text between block boundaries, with entities decoded and whitespace collapsed."""
    html = (html or "").removeprefix("\N{BYTE ORDER MARK}")
    parser = _BlockParser()
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    parser.feed(html[: truncated_tag.start()] if truncated_tag else html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _classify_region(tag: str, attributes: dict[str, str | None]) -> str | None:
    names = " ".join(filter(None, map(attributes.get, ("role", "class", "id"))))
    if not names or tag in ("html", "body"):
        return _REGION_BY_KEYWORD.get(tag)
    matched_regions = {
        _REGION_BY_KEYWORD.get(word.lower())
        for word in _NAME_WORD.findall(f"{tag} {_MODIFIER_PATTERN.sub('', names)}")
    }
    return next((region for region in REGIONS if region in matched_regions), None)


class _BlockParser(HTMLParser):
    """Lenient, browser-style parser: an end tag closes all tags open inside it, and an unmatched one closes nothing."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_OpenTag("", Element("body", None, ()), True)]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        attributes = dict(attrs)
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if is_block and (
            self._open[-1].shown or self._open[-1].tag in ("p", *_IMPLIED_END_TAGS)
        ):
            self.end_block()
            self._close("p")
            while self._open[-1].element.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].element.tag)
        if tag in _VOID_TAGS:
            return
        element, is_visible = (
            self._open[-1].element,
            self._open[-1].shown and tag not in _HIDDEN_TAGS,
        )
        if is_block and is_visible:
            region = _classify_region(tag, attributes)
            outer_regions = tuple(other for other in element.regions if other != region)
            element = Element(
                tag, element, (*outer_regions, region) if region else outer_regions
            )
        if attributes and tag not in ("html", "body"):
            is_visible = (
                is_visible
                and "hidden" not in attributes
                and not _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
        if tag == "a":
            self._in_link = "href" in attributes
        self._open.append(_OpenTag(tag, element, is_visible))
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p") and not self._depths[tag]:
            self.handle_data(" ")
        elif (
            tag in _INLINE_TAGS
            and self._open[-1].tag not in _INLINE_TAGS
            and self._open[-1].shown
        ):
            # A block that opened inside this inline element stays open.
            self._in_link = self._in_link and tag != "a"
        else:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].shown:
            self._pieces.append(data)
            if self._in_link and self._depths["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class rejects unknown section types."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        text, self._open[-1].element, min(self._link_chars, len(text))
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        closed_tag = None if self._depths[tag] else tag
        while closed_tag != tag:
            if self._open[-1].element is not self._open[-2].element:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1
