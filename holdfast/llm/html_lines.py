"""Extract the visible text lines of a web page and classify each one from its markup."""

import re
from collections import defaultdict
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class Zone(IntEnum):
    """Line category: boilerplate (FURNITURE), undetermined (OPEN) or article text (PROSE)."""

    FURNITURE = 0
    OPEN = 1
    PROSE = 2


class TextLine(NamedTuple):
    text: str
    zone: Zone


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard HTML tags and ARIA roles, grouped by how text extraction treats them.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _name_set(
    "audio canvas iframe noscript object script style svg template title video"
)
_BOILERPLATE_TAGS = _name_set(
    "aside button dialog footer header label menu nav select textarea"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _name_set(
    "article blockquote caption dd dt figcaption li p pre td th"
)
_BLOCK_TAGS = _PROSE_TAGS | _name_set(
    "address aside body center details dialog div dl fieldset figure footer form header hgroup hr "
    "html legend main menu nav ol section summary table tbody tfoot thead tr ul"
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_CLOSED_BY_SIBLING |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "p": _BLOCK_TAGS,
}
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)

# Keywords commonly found in class names and ids.
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget"
)
_MODIFIER_WORDS = _name_set("category has no tag with without")
_ARTICLE_NAME_PATTERN = re.compile(
    r"article|(article|entry|post|story)[-_]*(body|content|text)", re.I
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_IN_MAIN, _IN_ARTICLE = 1, 2
# Minimum share of the page's text for an article without a headline to count as the main content.
_MIN_ARTICLE_SHARE = 0.25


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    block: int = 0
    scope: int = 0
    unseen: bool = False
    in_link: bool = False
    furniture: str = ""


def _apply_attributes(element: _Element, attributes: dict[str, str | None]) -> _Element:
    """Update an element's state from its role, visibility, class names and id."""
    role = attributes.get("role")
    style = (attributes.get("style") or "").replace(" ", "")
    if "hidden" in attributes or "display:none" in style:
        return element._replace(unseen=True)
    if role == "main" or element.tag in ("html", "body", "main"):
        return (
            element._replace(scope=max(element.scope, _IN_MAIN))
            if role == "main"
            else element
        )
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "itemprop")
    ).split()
    for words in (
        {part.lower() for part in _NAME_PART_PATTERN.findall(name)} for name in names
    ):
        if words & _MODIFIER_WORDS or element.tag in _HEADING_TAGS:
            continue
        if words & _BOILERPLATE_WORDS:
            return element._replace(furniture="named")
        if "header" in words:
            element = element._replace(furniture=element.furniture or "header")
    if role in _BOILERPLATE_ROLES:
        return element._replace(furniture="named")
    if role == "article" or any(map(_ARTICLE_NAME_PATTERN.fullmatch, names)):
        return element._replace(scope=_IN_ARTICLE)
    return element


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[str, _Element, bool]] = []
        self._open = [_Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_line()
            while tag in _CLOSED_BY_SIBLING.get(self._block().tag, ()):
                self._close(self._open[-1].block)
        if tag in _VOID_TAGS:
            return
        _, block, scope, hidden, in_link, boilerplate = self._open[-1]
        if tag in _BOILERPLATE_TAGS or tag == "form":
            boilerplate = tag if boilerplate in ("", "form") else boilerplate
        elif tag in ("main", "article"):
            scope = max(scope, _IN_MAIN if tag == "main" else _IN_ARTICLE)
            # Some sites wrap the whole page in a form, or in a container named after its sidebar.
            boilerplate = "" if tag == "main" or boilerplate == "form" else boilerplate
        block = len(self._open) if tag in _BLOCK_TAGS else block
        element = _Element(
            tag,
            block,
            scope,
            hidden or tag in _NON_TEXT_TAGS,
            in_link or tag == "a",
            boilerplate,
        )
        self._depths[tag].append(len(self._open))
        self._open.append(_apply_attributes(element, dict(attrs)) if attrs else element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_line()
        if depths := self._depths.get(tag):
            if (
                tag in _BLOCK_TAGS
                or tag in _NON_TEXT_TAGS
                or depths[-1] > self._open[-1].block
            ):
                self._close(depths[-1])

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen and element.furniture == self._block().furniture:
            self._pieces.append(data)
            self._only_links &= element.in_link or not any(map(str.isalnum, data))

    def end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            is_link_only = self._only_links and any(map(str.isalnum, text))
            self.lines.append((text, self._block(), is_link_only))
        self._pieces, self._only_links = [], True

    def _block(self) -> _Element:
        return self._open[self._open[-1].block]

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _is_boilerplate(block: _Element, is_link_only: bool) -> bool:
    if block.tag in _HEADING_TAGS:
        return bool(block.furniture) and not (
            block.furniture == "header" and block.scope
        )
    return bool(block.furniture) or is_link_only and block.tag != "p"


def text_lines(html: str) -> list[TextLine]:
    """Split a page into non-empty text lines at block elements and ``<br>`` tags.

    Character references are decoded and whitespace is collapsed. If the page marks up an article,
    or failing that a main section, everything outside it except the headline is boilerplate.
    Unclosed and unmatched tags are tolerated at any nesting depth.
    """
    parser = _LineParser()
    # Older versions of HTMLParser raise on unknown marked sections.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    lines = [
        (text, block, _is_boilerplate(block, is_link_only))
        for text, block, is_link_only in parser.lines
    ]
    content = [
        (text, block) for text, block, is_boilerplate in lines if not is_boilerplate
    ]
    min_chars = _MIN_ARTICLE_SHARE * sum(len(text) for text, _ in content)

    def has_main_content(scope: int) -> bool:
        in_scope = [(text, block) for text, block in content if block.scope >= scope]
        has_headline = len(in_scope) > 1 and any(
            block.tag == "h1" for _, block in in_scope
        )
        return has_headline or sum(len(text) for text, _ in in_scope) >= min_chars

    scope = next(filter(has_main_content, (_IN_ARTICLE, _IN_MAIN)), 0)

    def classify_zone(block: _Element, is_boilerplate: bool) -> Zone:
        if is_boilerplate or block.scope < scope and block.tag != "h1":
            return Zone.FURNITURE
        in_article = block.scope == scope == _IN_ARTICLE
        return Zone.PROSE if in_article and block.tag in _PROSE_TAGS else Zone.OPEN

    return [
        TextLine(text, classify_zone(block, is_boilerplate))
        for text, block, is_boilerplate in lines
    ]
