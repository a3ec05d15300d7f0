"""Extract candidate main-text blocks from an HTML page, using its markup to drop boilerplate."""

import re
from collections import Counter
from html import unescape
from itertools import accumulate
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
       (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class modifiers such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[a-z]+")
# No code point needs this many digits, and Python refuses to parse thousands of digits as an int.
_LONG_CHAR_REFERENCE = re.compile(r"&#(\d{9,})")

# HTML elements grouped by layout and closing rules.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_ELEMENTS = _HEADING_ELEMENTS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_CLOSED_BY = {
    "p": _BLOCK_ELEMENTS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Elements, ARIA roles and class/id keywords that indicate boilerplate around an article.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe topbar widget""".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# These boilerplate markers can also appear on a whole-page wrapper, as in "layout sidebar-left".
_WRAPPER_MARKERS = frozenset({"form", "side", "sidebar"})

_UNMARKED, _CONTENT, _ARTICLE = range(3)
_SIGNIFICANT_FRACTION = 1 / 5
# A heading, summary and byline alone do not count as a full article.
_LEAD_BLOCK_COUNT = 3


class PageText(NamedTuple):
    """A page's candidate text blocks, and whether they are marked up as an article."""

    blocks: list[str]
    marked: bool


class _Context(NamedTuple):
    furniture: bool = False
    region: int = _UNMARKED
    header: bool = False
    heading: str = ""
    link: bool = False


class _Element(NamedTuple):
    name: str
    enclosing_block: str
    first_block: int
    context: _Context


class _Block(NamedTuple):
    text: str
    region: int
    heading: str
    mostly_links: bool


def extract_page_text(html: str) -> PageText:
    """Extract text blocks from the page region most explicitly marked up as content.

    Malformed HTML is parsed on a best-effort basis. Character references are decoded and
    whitespace is collapsed.
    """
    page_text = _read(html, ignored_marks=frozenset())
    if not page_text.blocks and (fallback := _read(html, _WRAPPER_MARKERS)).marked:
        return fallback
    return page_text


def _read(html: str, ignored_marks: frozenset[str]) -> PageText:
    parser = _BlockParser(ignored_marks)
    position = 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["name"].lower())
        elif match["name"]:
            parser.open(match["name"].lower(), match["attributes"])
    parser.add_text(html[position:])
    return parser.finish()


class _BlockParser:
    """Tracks a page's stack of open elements and collects its text blocks."""

    def __init__(self, ignored_marks: frozenset[str]):
        self._ignored_marks = ignored_marks
        self._open = [_Element("", "", 0, _Context())]
        self._open_names = Counter()
        self._parts: list[tuple[str, _Context]] = []
        self._after_break = False
        self._blocks: list[_Block] = []
        self._extents: list[range] = []

    def add_text(self, text: str) -> None:
        context = self._open[-1].context
        if text and not context.furniture and (context.heading or not context.header):
            self._parts.append(
                (
                    unescape(_LONG_CHAR_REFERENCE.sub(_truncate_char_reference, text)),
                    context,
                )
            )
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_ELEMENTS or tag == "br" and self._after_break:
            self._end_block()
            while tag in _CLOSED_BY.get(self._open[-1].enclosing_block, ()):
                self.close(self._open[-1].enclosing_block)
        if tag == "br":
            self.add_text(" ")
            self._after_break = True
        if tag in _VOID_ELEMENTS or tag == "svg" and attributes.endswith("/"):
            return
        parent = self._open[-1]
        enclosing_block = tag if tag in _BLOCK_ELEMENTS else parent.enclosing_block
        context = _derive_child_context(
            tag, attributes, parent.context, self._ignored_marks
        )
        self._open.append(_Element(tag, enclosing_block, len(self._blocks), context))
        self._open_names[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_ELEMENTS:
            self._end_block()
        if self._open_names[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> PageText:
        self._end_block()
        while self._open:
            self._pop()
        if article := [
            block.text for block in self._blocks if block.region == _ARTICLE
        ]:
            return PageText(article, marked=True)
        texts = ["" if block.mostly_links else block.text for block in self._blocks]
        content = [
            t if block.region == _CONTENT else ""
            for t, block in zip(texts, self._blocks)
        ]
        # A class such as "post-date" matches a keyword but covers too little to be the main text.
        if sum(map(len, content)) > _SIGNIFICANT_FRACTION * sum(map(len, texts)):
            texts = content
        return PageText(
            [texts[i] for i in self._around_title(texts) if texts[i]], marked=False
        )

    def _around_title(self, texts: list[str]) -> range:
        """Return the block range of the innermost qualifying element around the main heading.

        An element qualifies if it holds most of the text or a full article. Defaults to all blocks.
        """
        title_index = next(
            (i for i, b in enumerate(self._blocks) if b.heading == "h1" and texts[i]),
            -1,
        )
        offsets = [0, *accumulate(map(len, texts))]
        for extent in self._extents:
            min_fraction = (
                _SIGNIFICANT_FRACTION if len(extent) > _LEAD_BLOCK_COUNT else 1 / 2
            )
            if (
                title_index in extent
                and offsets[extent.stop] - offsets[extent.start]
                > min_fraction * offsets[-1]
            ):
                return extent
        return range(len(texts))

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_names[element.name] -= 1
        if len(self._blocks) - element.first_block > 1:
            self._extents.append(range(element.first_block, len(self._blocks)))
        return element.name

    def _end_block(self) -> None:
        if not self._parts:
            return
        parts, self._parts = self._parts, []
        if text := " ".join("".join(part for part, _ in parts).split()):
            context = next(context for part, context in parts if part.strip())
            link_chars = sum(
                len(part.strip()) for part, part_context in parts if part_context.link
            )
            mostly_links = 2 * link_chars > len(text) and not context.heading
            self._blocks.append(
                _Block(text, context.region, context.heading, mostly_links)
            )


def _derive_child_context(
    tag: str, attributes: str, parent: _Context, ignored_marks: frozenset
) -> _Context:
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    keywords = set()
    if attrs and tag not in ("html", "body"):
        class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
        keywords.update(_NAME_PART.findall(_LAYOUT_MODIFIER.sub("", class_and_id)))
    role = attrs.get("role")

    # Some sites wrap the whole page in a form or a layout class, so "main" resets the context.
    if "main" in (tag, role):
        return _Context(region=max(parent.region, _CONTENT))
    region = parent.region
    if "article" in (tag, role) or attrs.get("itemprop") == "articlebody":
        region = _ARTICLE
    elif (
        tag in _BLOCK_ELEMENTS
        and tag not in _HEADING_ELEMENTS
        and keywords & _CONTENT_KEYWORDS
    ):
        region = max(region, _CONTENT)
    is_header = tag == "header" or "header" in keywords
    is_boilerplate = (
        parent.furniture
        or (tag in _BOILERPLATE_ELEMENTS and tag not in ignored_marks)
        or role in _BOILERPLATE_ROLES
        or bool((keywords - ignored_marks) & _BOILERPLATE_KEYWORDS)
        or (
            is_header
            and parent.region == _UNMARKED
            and (region == _UNMARKED or "main" in keywords)
        )
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    heading = tag if tag in _HEADING_ELEMENTS else parent.heading
    in_link = parent.link or tag == "a" and "href" in attrs
    return _Context(
        is_boilerplate, region, parent.header or is_header, heading, in_link
    )


def _truncate_char_reference(number: re.Match) -> str:
    return f"&#{number[1].lstrip('0')[:8] or 0}"
