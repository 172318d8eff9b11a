"""Parse possibly malformed HTML into a tree of block elements with text nodes as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT = "#text"
NO_HINT, CONTENT, FURNITURE = range(3)

# Tags grouped by how their content is rendered.
_BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = {"br", "hr", "body", "head", "html"}
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_PROSE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Tags and class, id or role keywords that mark an element as content or boilerplate.
_CONTENT_TAGS = {"article", "main"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav", "search"}
_CONTENT_WORDS = set("article articlebody content entry main post story".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "discussion foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# No code point needs this many digits, and Python refuses to parse integers with thousands of them.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifiers such as "has-sidebar" or "no-ads" do not describe the element's own role.
_MODIFIER = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Tree:
    """Nodes in document order, so parents precede their children. Node 0 is the page root."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    hints: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add(
        self, parent: int, tag: str, hint: int, text: str = "", link_chars: int = 0
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.tags.append(tag)
        self.hints.append(hint)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


def parse_html(html: str) -> Tree:
    """Parse a page into a tree of its block elements and visible text.

    Character references are decoded and whitespace is collapsed. Scripts, styles, comments, controls
    and hidden elements yield no text. Missing end tags are inferred and unmatched ones are ignored.
    """
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.text(html[pos : markup.start()])
        closing_slash, tag, attributes = markup.groups()
        pos = markup.end()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BREAK_TAGS:
            builder.end_text()
        elif closing_slash:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            )
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            builder.open(tag, attributes)
    builder.text(html[pos:])
    builder.end_text()
    return builder.tree


@dataclass(frozen=True, slots=True)
class _OpenElement:
    """An entry on the open-element stack, with the state inherited by the text inside it.

    ``block_depth`` is the stack index of the nearest block element, which may be this one.
    """

    tag: str
    node: int
    block_depth: int = 0
    hidden: bool = False
    linked: bool = False
    furniture: bool = False


class _TreeBuilder:
    def __init__(self) -> None:
        self.tree = Tree()
        self._open = [_OpenElement("", self.tree.add(0, "body", NO_HINT))]
        self._open_counts: defaultdict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._linked = self._furniture = 0

    def text(self, raw_text: str) -> None:
        parent = self._open[-1]
        if not parent.hidden:
            self._parts.append(
                text := unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw_text))
            )
            self._linked += parent.linked and len(text.strip())
            self._furniture += parent.furniture and len(text.strip())

    def end_text(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                hint = FURNITURE if self._furniture > 0.9 * len(text) else NO_HINT
                self.tree.add(
                    self._open[-1].node, TEXT, hint, text, min(self._linked, len(text))
                )
            self._parts, self._linked, self._furniture = [], 0, 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_text()
            self._end_implied(_IMPLIED_END_TAGS.get(tag, ()))
        elif tag == "a" and self._open[-1].linked:
            self.close(tag)
        effective_tag, hint, is_hidden = _parse_attributes(tag, attributes)
        parent = self._open[-1]
        node = (
            self.tree.add(parent.node, effective_tag, hint) if is_block else parent.node
        )
        in_link = parent.linked or (tag == "a" and "href" in attributes.lower())
        in_boilerplate = not is_block and (parent.furniture or hint == FURNITURE)
        block_depth = len(self._open) if is_block else parent.block_depth
        self._open.append(
            _OpenElement(
                tag,
                node,
                block_depth,
                parent.hidden or is_hidden,
                in_link,
                in_boilerplate,
            )
        )
        self._open_counts[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
        # Scan only if the tag is open. Every element scanned is popped, so this is amortized O(1).
        if self._open_counts.get(tag):
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            if self._open[depth].node != self._open[-1].node:
                self.end_text()
            self._end_from(depth)

    def _end_implied(self, tags_to_close: set[str] | tuple[()]) -> None:
        while depth := self._open[-1].block_depth:
            tag = self._open[depth].tag
            if tag != "p" and tag not in tags_to_close:
                return
            self._end_from(depth)

    def _end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_counts[self._open.pop().tag] -= 1


@lru_cache(maxsize=1024)
def _parse_attributes(tag: str, attributes: str) -> tuple[str, int, bool]:
    """Return an element's effective tag, its content or boilerplate hint, and whether to skip its text."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", identifiers))
    }
    is_hidden = (
        tag in _NON_PROSE_TAGS
        or "hidden" in values
        or _HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    if tag in _CONTENT_TAGS and not words & {"comment", "reply"}:
        return tag, CONTENT, is_hidden
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return tag, FURNITURE, is_hidden
    if tag == "div" and "header" in words:
        return (
            "header",
            CONTENT if words & _CONTENT_WORDS - {"main"} else NO_HINT,
            is_hidden,
        )
    return tag, CONTENT if words & _CONTENT_WORDS else NO_HINT, is_hidden
