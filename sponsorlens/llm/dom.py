"""Parse HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag names from the HTML standard, grouped by rendering behaviour.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q ruby s samp"
    " small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_DOCUMENT_TAGS = frozenset("html head body".split())

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Attributes other than `id` that describe an element's purpose.
_NAME_ATTRIBUTES = ("class", "role", "itemprop", "data-testid", "data-component")
_MAX_LABEL_WORDS = 2

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element or a text block.

    For an element, `names` holds its class, role and similar attributes. For a text block, it holds the
    classes of the outermost inline element that has any, provided that element wraps the entire text.
    """

    tag: str
    parent: int
    names: str = ""
    id: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse(html: str) -> list[Node]:
    """Parse possibly malformed HTML into nodes in document order, starting with the page root.

    Character references are decoded, and whitespace within a block is collapsed. Text that a
    browser wouldn't render as prose, such as scripts and hidden elements, is skipped.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_text()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An open element, with the block node, link state, visibility and inline classes that its text inherits."""

    tag: str
    node: int
    in_link: bool
    is_hidden: bool
    classes: str = ""


@dataclass
class _PendingText:
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    classes: set[str] = field(default_factory=set)


def _extract_names(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's descriptive attributes, its tag if custom, and any `aria-label` too short to be a title."""
    names = [attributes[name] for name in _NAME_ATTRIBUTES if name in attributes]
    if "-" in tag:
        names.append(tag)
    if (
        0
        < len(label_words := attributes.get("aria-label", "").split())
        <= _MAX_LABEL_WORDS
    ):
        names += label_words
    return " ".join(names)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", -1)]
        self._open = [_OpenElement("body", 0, False, False)]
        self._levels: dict[str, list[int]] = defaultdict(list)
        self._text = _PendingText()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._open[-1].node].controls += 1
        if tag in ("br", "hr") and not self._open[-1].is_hidden:
            self.end_text()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        is_block = tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS
        if is_block and not (
            self._open[-1].is_hidden and self._level(*_NON_CONTENT_TAGS)
        ):
            self.end_text()
            self._close_implied(tag)
        _, node_index, in_link, is_hidden, classes = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden |= (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if is_block and not is_hidden:
            self.nodes.append(
                Node(
                    tag,
                    node_index,
                    _extract_names(tag, attributes),
                    attributes.get("id", ""),
                )
            )
            node_index, classes = len(self.nodes) - 1, ""
        elif "class" in attributes and not self._level("pre", "code"):
            # Inside code, classes such as `comment` are only for syntax highlighting.
            classes = classes or attributes["class"]
        self._levels[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                node_index,
                in_link or tag == "a" and "href" in attributes,
                is_hidden,
                classes,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        level = self._level(*HEADINGS) if tag in HEADINGS else self._level(tag)
        if not level:
            if tag == "p" and not self._open[-1].is_hidden:
                self.end_text()
        elif tag not in _INLINE_TAGS or self._open[level].node == self._open[-1].node:
            self._close_from(level)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._text.parts.append(data)
            self._text.link_chars += len(data.strip()) if self._open[-1].in_link else 0
            if not data.isspace():
                self._text.classes.add(self._open[-1].classes)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_text(self) -> None:
        if self._text.parts:
            if text := " ".join("".join(self._text.parts).split()):
                link_chars = min(self._text.link_chars, len(text))
                names = self._text.classes.pop() if len(self._text.classes) == 1 else ""
                self.nodes.append(
                    Node(
                        TEXT,
                        self._open[-1].node,
                        names,
                        text=text,
                        link_chars=link_chars,
                    )
                )
            self._text = _PendingText()

    def _level(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of `tags`, or 0 if there is none."""
        return max(
            [levels[-1] for tag in tags if (levels := self._levels.get(tag))], default=0
        )

    def _close_implied(self, tag: str) -> None:
        if level := self._level("p"):
            self._close_from(level)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (level := self._level(*tags_to_close)) > self._level(*scope_tags):
                self._close_from(level)

    def _close_from(self, level: int) -> None:
        if self._open[level - 1].node != self._open[-1].node:
            self.end_text()
        while len(self._open) > level:
            self._levels[self._open.pop().tag].pop()
