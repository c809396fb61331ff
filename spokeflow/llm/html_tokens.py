"""Parse possibly malformed HTML into a balanced stream of block tags and text tokens."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

from spokeflow.llm.wrappers import LINKS, PROSE_TAGS, TEXT, Pattern

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"

_MAX_DEPTH = 60
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML tags grouped by how they are parsed. The content of raw text elements is neither markup nor visible text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I)
    for tag in "script style title textarea iframe".split()
}
_BREAK_TAGS = frozenset("br hr".split())
_VOID_TAGS = frozenset(
    "area base col embed head img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp small span strike strong "
    "sub sup time tt u var".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELLS = frozenset(("td", "th"))
_TERMS = frozenset(("dt", "dd"))
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}

# Tags, ARIA roles and class/id keywords that identify an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav noscript select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies search share sidebar social sponsor sponsored subscribe widget".split()
)


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(preceding_text, tag, attributes)`` tuples. End tags start with a slash; ``tag`` is empty if absent."""
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        slash, name, attributes = markup.groups("")
        tag = slash + name.lower()
        text = html[pos : markup.start()]
        pos = markup.end()
        if tag in _RAW_TEXT_END_PATTERNS:
            tag, pos = "", (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            )
        yield text, tag, attributes
    yield html[pos:], "", ""


def _get_element_name_and_role(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's name within its template, stripped of numeric identifiers, and its role."""
    values = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in ("html", "body"):
        return "", ""
    names = (
        values.get("class", "").split()
        or re.sub(r"\d+", "", values.get("id", "")).split()
    )
    name = re.sub(r"[-_]\d+", "", names[0]) if names else ""
    # Skip content-derived attributes: heading and section anchors are slugs, and article classes list topics.
    keys = (
        ["role"]
        + ["class"] * (tag != "article")
        + ["id"] * (tag not in _HEADING_TAGS and tag not in _INLINE_TAGS)
    )
    keywords = {
        word.lower()
        for key in keys
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", values.get(key, ""))
    }
    is_hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
        or name in _BOILERPLATE_KEYWORDS
    ):
        return name, FURNITURE
    if tag == HEADER or HEADER in keywords and tag not in _HEADING_TAGS:
        return name, HEADER
    role = next(
        (role for role in (ARTICLE, MAIN) if role in (tag, values.get("role"))), ""
    )
    return "" if tag in PROSE_TAGS and "class" not in values else name, role


class _PageBuilder:
    """Build a page tree from a stack of open elements. Text beyond the depth limit goes to the deepest retained one."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self._open: list[tuple[str, str, str, list[Pattern]]] = [("", "", "", [])]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        self._n_linked += self._in_link * len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._pieces.append(" ")
        if (
            tag in _BREAK_TAGS
            or tag in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        is_plain_tag = (
            not attributes and (tag in PROSE_TAGS or tag in _INLINE_TAGS) or tag == "a"
        )
        name, role = (
            ("", "") if is_plain_tag else _get_element_name_and_role(tag, attributes)
        )
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if (
            tag in _INLINE_TAGS
            and (role != FURNITURE or self._n_open["pre"])
            and not self._n_open[tag]
        ):
            return
        self._end_block()
        while tag not in _INLINE_TAGS and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_last()
        self._open.append(
            (
                tag,
                name,
                role,
                [] if len(self._open) <= _MAX_DEPTH else self._open[-1][3],
            )
        )
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._n_open[tag]:
            self._end_block()
            self._in_link = False
            while self._close_last() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._pieces.append(" ")

    def finish(self) -> Pattern:
        self._end_block()
        while len(self._open) > 1:
            self._close_last()
        return Pattern("", children=tuple(self._open[0][3]))

    def _end_block(self) -> None:
        if self._pieces:
            if block := " ".join("".join(self._pieces).split()):
                self.blocks.append(block)
                self._open[-1][3].append(
                    Pattern(LINKS if 2 * self._n_linked > len(block) else TEXT)
                )
            self._pieces, self._n_linked = [], 0

    def _close_last(self) -> str:
        tag, name, role, children = self._open.pop()
        self._n_open[tag] -= 1
        if children and len(self._open) <= _MAX_DEPTH:
            self._open[-1][3].append(Pattern(tag, name, role, tuple(children)))
        return tag


def parse_page(html: str) -> tuple[Pattern, list[str]]:
    """Parse a page into a pattern that matches it exactly and the ordered text blocks that fill its slots.

    A block is the text between two block tags, with character references decoded and whitespace
    collapsed to single spaces. Comments, scripts, styles and elements without text are dropped.
    """
    builder = _PageBuilder()
    for text, tag, attributes in _tokenize_html(
        re.sub(r"&#\d{8,};?", "�", html) if "&#" in html else html
    ):
        if text:
            builder.add_text(text)
        if tag.startswith("/"):
            builder.end(tag[1:])
        elif tag:
            builder.start(tag, attributes)
    return builder.finish(), builder.blocks
