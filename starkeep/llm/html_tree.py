"""Parse HTML, including malformed markup, into text blocks and their containing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tokenise with a regex because Python's built-in HTML parser raises on some malformed pages.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Matches an overlong decimal character reference and captures the digits needed to decode it.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "caption dd dt figcaption li p pre summary td th".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside blockquote body center details dialog div dl fieldset figure footer
    form header hgroup hr main menu nav ol section table tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("script style textarea title".split())
_NON_CONTENT_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noscript object script select
    style svg template textarea title video""".split()
)

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())

# These keywords also often appear on full-page wrappers, as in `content-sidebar-wrap`.
_LAYOUT_KEYWORDS = frozenset(
    "footer header menu nav navbar navigation sidebar topbar".split()
)

# Names with these keywords describe a layout, topic or state: `has-sidebar`, `comments-open`.
_MODIFIER_KEYWORDS = frozenset(
    "and category enabled has no open tag with without".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element that spans the page's text blocks in the range [`first`, `end`)."""

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    names_content: bool = False
    holds_article: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """Text between two block-level tags. `linked` is the number of characters inside links."""

    text: str
    linked: int
    element: Element


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible, non-boilerplate text blocks and the elements, in document order."""
    parser = _PageParser()
    parser.read(html)
    return parser.blocks, parser.elements


@dataclass(frozen=True, slots=True)
class _OpenTag:
    """An open tag. Its text is skipped if it has any skip `reasons`, including inherited ones."""

    tag: str
    element: Element
    reasons: frozenset[str]


class _PageParser:
    """Keeps a stack of open tags, so neither depth nor unclosed tags cost more than linear time."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("", None, 0)]
        self._stack = [_OpenTag("", self.elements[0], frozenset())]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False

    def read(self, html: str) -> None:
        """Parse a complete page, populating `blocks` and `elements`."""
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end_tag(tag)
            elif tag and markup["attrs"].endswith("/") and tag in _NON_CONTENT_TAGS:
                continue
            elif tag in _RAW_TEXT_TAGS:
                pos = (
                    re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
                    .search(html, pos)
                    .start()
                )
            elif tag:
                self._start_tag(tag, markup["attrs"])
        self._text(html[pos:])
        while len(self._stack) > 1:
            self._pop()
        self._end_block()
        self.elements[0].end = len(self.blocks)

    def _start_tag(self, tag: str, attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_tag("p")
            while (parent_tag := self._stack[-1].element.tag) in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end_tag(parent_tag)
            self._end_block()
        elif tag == "a":
            self._end_tag("a")
        elif tag == "br":
            self._line_break()
        if tag not in _VOID_TAGS:
            self._push(
                tag,
                {
                    k.lower(): v.strip("\"'")
                    for k, v in _ATTRIBUTE_PATTERN.findall(attrs)
                },
            )

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].reasons:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._open_tags["a"]:
                self._linked += len(text.strip())

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._stack[-1]
        attr_words = _extract_attribute_words(attrs)
        element = parent.element
        if tag in _BLOCK_TAGS:
            element = Element(tag, parent.element, len(self.blocks))
            element.names_content = tag in ("article", "main") or bool(
                attr_words & _CONTENT_KEYWORDS
            )
            element.holds_article = tag in ("article", "main", "h1")
            self.elements.append(element)
        skip_reasons = parent.reasons | self._reasons_to_skip(tag, attrs, attr_words)
        if _is_main(tag, attrs):
            skip_reasons -= _LAYOUT_KEYWORDS
        self._stack.append(_OpenTag(tag, element, skip_reasons))
        self._open_tags[tag] += 1

    def _reasons_to_skip(
        self, tag: str, attrs: dict[str, str], attr_words: set[str]
    ) -> set[str]:
        if tag in ("html", "body"):
            return set()
        if tag in _NON_CONTENT_TAGS or _is_hidden(attrs):
            return {"not content"}
        # Attributes on headings and inside code blocks describe the text, as in `id="social-life"`.
        is_text = tag in HEADING_TAGS or self._open_tags["pre"]
        skip_reasons = (
            set()
            if is_text or _is_main(tag, attrs)
            else (attr_words | {tag}) & _BOILERPLATE_KEYWORDS
        )
        if self._open_tags["article"] or attr_words & (_CONTENT_KEYWORDS - {"main"}):
            # Keep an article's own header because it contains the headline.
            skip_reasons.discard("header")
        return skip_reasons

    def _pop(self) -> str:
        closed = self._stack[-1]
        if closed.tag in _BLOCK_TAGS:
            self._end_block()
            closed.element.end = len(self.blocks)
            closed.element.parent.holds_article |= closed.element.holds_article
        self._stack.pop()
        self._open_tags[closed.tag] -= 1
        return closed.tag

    def _line_break(self) -> None:
        """Treat a single <br> as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, min(self._linked, len(text)), self._stack[-1].element)
            )
        self._parts, self._linked = [], 0


def _is_main(tag: str, attrs: dict[str, str]) -> bool:
    return "main" in (tag, attrs.get("role"))


def _is_hidden(attrs: dict[str, str]) -> bool:
    style = attrs.get("style", "").replace(" ", "").lower()
    return "hidden" in attrs or "display:none" in style or "visibility:hidden" in style


def _extract_attribute_words(attrs: dict[str, str]) -> set[str]:
    words = set()
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        parts = {
            part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
        }
        if not parts & _MODIFIER_KEYWORDS:
            words |= parts
    return words
