"""Single-pass HTML parser that extracts visible text blocks and tolerates malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by how they render: block-level, void, or not displayed as text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS_PATTERN = "iframe|noframes|noscript|script|style|textarea|title"
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys((*HEADING_TAGS, "p"), HEADING_TAGS),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"
    rf"|<({_RAW_TEXT_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Used to truncate numeric character references: eight digits already exceed the Unicode range,
# and int() raises on strings with thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element and its content statistics. ``names`` holds its class, id and role."""

    parent: "Element | None"
    tag: str
    names: str = ""
    child_tags: set[str] = field(default_factory=set)
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """The text of a paragraph, heading, cell or line, with its link character count."""

    element: Element
    text: str
    link_chars: int


def _normalize_text(fragments: list[str]) -> str:
    decoded = (
        unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text
        for text in fragments
    )
    return " ".join("".join(decoded).split())


class Page:
    """A parsed page, with ``elements`` in pre-order and text ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements = [Element(None, "body")]
        self.blocks = []
        # Stack of open tags as (tag name, enclosing block element, whether its content is hidden).
        self._open = [("", self.elements[0], False)]
        self._counts = Counter()
        self._pieces, self._linked = [], []
        position = int(html.startswith("\ufeff"))
        for match in _MARKUP_RE.finditer(html):
            self._add(html[position : match.start()])
            position, (_, closing, tag, attributes) = match.end(), match.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add(html[position:])
        self._flush()
        for block in self.blocks:
            block.element.chars += len(block.text)
            block.element.link_chars += block.link_chars
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.has_headline |= element.has_headline or element.tag == "h1"

    def _add(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._pieces.append(text)
            if self._counts["a"]:
                self._linked.append(text)

    def _flush(self) -> None:
        if self._pieces and (text := _normalize_text(self._pieces)):
            self.blocks.append(
                Block(self._open[-1][1], text, len(_normalize_text(self._linked)))
            )
        self._pieces, self._linked = [], []

    def _start(self, tag: str, raw_attrs: str) -> None:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        is_hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))
        )
        if tag in _BLOCK_TAGS:
            self._flush()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
            self._open[-1][1].child_tags.add(tag)
        elif tag == "a":
            self._end(tag)
        _, element, parent_hidden = self._open[-1]
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or (tag in _NON_CONTENT_TAGS and raw_attrs.endswith("/"))
        ):
            return
        if tag in _BLOCK_TAGS:
            # Ignore heading ids, which just repeat the heading text.
            name_attrs = (
                ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
            )
            names = " ".join(attrs[name] for name in name_attrs if name in attrs)
            self.elements.append(element := Element(element, tag, names))
        elif not (is_hidden or self._counts[tag] or (tag == "a" and "href" in attrs)):
            return
        self._open.append((tag, element, parent_hidden or is_hidden))
        self._counts[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
        closed_tag = None if self._counts[tag] else tag
        while closed_tag != tag:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._flush()
            closed_tag = self._open.pop()[0]
            self._counts[closed_tag] -= 1
