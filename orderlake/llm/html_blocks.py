"""Parse HTML into a flat list of text blocks with features for boilerplate detection."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

from orderlake.llm.page_outline import NO_ELEMENT, MarkedBlock, resolve_block_flags

BLOCKS_TYPE = (
    "array<struct<text:string,words:int,link_words:int,heading:int,"
    "in_article:int,in_header:int,in_furniture:int>>"
)

_HEADINGS = {"h1": 1, "h2": 2, "h3": 3, "h4": 4, "h5": 5, "h6": 6}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BLOCK_TAGS = {
    *_HEADINGS,
    *_BOILERPLATE_TAGS,
    *"address article blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure header hgroup hr html legend li main ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split(),
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements that need no end tag, mapped to the start tags that implicitly close them.
_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(_HEADINGS, {*_HEADINGS, "p"}),
}

# Tokens in class, id, role and itemprop attributes that identify page sections.
_BOILERPLATE_NAMES = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr legal login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond search share "
    "sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar "
    "widget".split()
)
_HEADER_NAMES = {"head", "header"}
_ARTICLE_NAMES = {"article", "content", "entry", "main", "post", "story"}
# A class with one of these prefixes describes a state or topic rather than a page section.
_QUALIFIERS = {"category", "has", "is", "no", "tag", "with", "without"}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile("<[A-Za-z/!?]")
# Numbers this long can exceed Python's int conversion limit and are not valid code points.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{600,};?")


class _ElementContext(NamedTuple):
    """An open element and the properties inherited by all text inside it."""

    tag: str = ""
    block_tag: str = ""
    unread: bool = False
    in_link: bool = False
    heading: int = 0
    in_article: bool = False
    in_header: bool = False
    furniture: int = NO_ELEMENT
    article: int = NO_ELEMENT


def text_blocks(html: str | None) -> list[dict]:
    """Parse HTML into :data:`BLOCKS_TYPE` blocks in document order. Any string is accepted.

    Character references are decoded and whitespace is collapsed. Scripts, styles, controls and
    hidden elements are skipped. ``heading`` is the heading level, or 0 for other blocks.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html or ""))
    parser.close()
    return resolve_block_flags(parser.blocks, parser.outer_furniture)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[MarkedBlock] = []
        self.outer_furniture: dict[int, int] = {}
        self._numbers = count(NO_ELEMENT + 1)
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_words = 0
        self._longest = 0
        self._place = _ElementContext()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _CLOSED_BY.get(self._open[-1].block_tag, ()):
                self._close(self._open[-1].block_tag)
        elif tag == "a":
            self._close(tag)
        if tag == "br":
            self._texts.append(" ")
        elif tag not in _VOID_TAGS:
            parent = self._open[-1]
            element_id = next(self._numbers)
            self._open.append(
                _build_element_context(parent, element_id, tag, dict(attrs))
            )
            self._open_tags[tag] += 1
            if self._open[-1].furniture == element_id:
                self.outer_furniture[element_id] = parent.furniture

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.unread:
            return
        self._texts.append(data)
        if context.in_link:
            self._link_words += len(data.split())
        if len(data.strip()) > self._longest:
            self._longest, self._place = len(data.strip()), context

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Treat <![...]> as a comment, as browsers do. The base class can raise an error on it.
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # As in a browser, an unterminated tag or comment consumes the rest of the page.
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        """Flush the current block, using the element context of its longest text run."""
        words = "".join(self._texts).split()
        if words:
            inherited_fields = (
                "heading",
                "in_article",
                "in_header",
                "furniture",
                "article",
            )
            context = {name: getattr(self._place, name) for name in inherited_fields}
            link_words = min(self._link_words, len(words))
            self.blocks.append(
                MarkedBlock(" ".join(words), len(words), link_words, **context)
            )
        self._texts, self._link_words, self._longest = [], 0, 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1


def _build_element_context(
    parent: _ElementContext,
    element_id: int,
    tag: str,
    attributes: dict[str, str | None],
) -> _ElementContext:
    is_non_root = tag not in ("html", "body")
    name_tokens = (
        _extract_name_tokens(attributes, tag) if attributes and is_non_root else set()
    )
    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style") or "")
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or not name_tokens.isdisjoint(
        _BOILERPLATE_NAMES
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = (
        is_main or tag == "article" or not name_tokens.isdisjoint(_ARTICLE_NAMES)
    )
    return _ElementContext(
        tag=tag,
        block_tag=(
            tag if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS else parent.block_tag
        ),
        unread=parent.unread or tag in _SKIPPED_TAGS or (is_hidden and is_non_root),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        heading=_HEADINGS.get(tag, parent.heading),
        in_article=parent.in_article or is_article,
        in_header=parent.in_header
        or tag == "header"
        or not name_tokens.isdisjoint(_HEADER_NAMES),
        furniture=(
            NO_ELEMENT
            if is_main
            else element_id if is_boilerplate else parent.furniture
        ),
        article=element_id if tag == "article" else parent.article,
    )


def _extract_name_tokens(attributes: dict[str, str | None], tag: str) -> set[str]:
    # Ignore heading ids, which are usually generated from the heading text.
    attr_names = (
        ("class", "role") if tag in _HEADINGS else ("class", "role", "id", "itemprop")
    )
    name_tokens = set()
    for label in " ".join(attributes.get(name) or "" for name in attr_names).split():
        words = [word.lower() for word in _NAME_WORD.findall(label)]
        if _QUALIFIERS.isdisjoint(words[:1]):
            name_tokens.update(words)
    return name_tokens
