"""A lenient HTML tree builder that infers omitted tags, as browsers do.

``html``, ``head`` and ``body`` are always implied, and the root represents all three. The parser never recurses or
scans the stack of open elements, so it supports arbitrary nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Set
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Numeric character references this long are not valid code points, and can exceed Python's integer parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}
_FOREIGN = frozenset("math svg".split())
# Scope boundaries: a tag inside one of these elements cannot close an element outside it.
_SCOPES = CELLS | frozenset("button caption object table template".split())
_TABLE_SCOPES = frozenset("table template".split())
_INLINE_SCOPES = _SCOPES | BLOCKS

# Maps a start tag to (tags it implicitly closes, scope boundaries it cannot cross).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPES | LISTS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "tr": ({"tr"}, _TABLE_SCOPES),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS, _TABLE_SCOPES)),
    **dict.fromkeys(ROW_GROUPS, (ROW_GROUPS, _TABLE_SCOPES)),
}
# End tag patterns for raw text elements, whose content is never parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title xmp".split()
}
# Formatting elements, whose end tag takes effect even inside a block that was opened after them.
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
# Limits from the HTML standard: how many blocks such an end tag can cross, and how many formatting elements reopen.
_MAX_ADOPTED_BLOCKS = 8
_MAX_REOPENED_FORMATTING_TAGS = 3


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element whose children are elements or text nodes."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


class ParsedPage:
    """A parsed HTML page with its ``root`` element, optional ``title`` and the CSS source of its ``style_sheets``."""

    def __init__(self, html: str):
        self.root = Element("body")
        self.title: str | None = None
        self.style_sheets: list[str] = []
        self._open = [self.root]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._block_depths: list[int] = []
        html = (
            html.removeprefix("﻿")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        self._read(_OVERLONG_REFERENCE.sub("�", html))

    def _read(self, html: str) -> None:
        pos = 0
        while match := _MARKUP.search(html, pos):
            self._add_text(unescape(html[pos : match.start()]))
            pos = match.end()
            is_end_tag, tag, raw_attributes = match.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if is_end_tag:
                self._end(tag)
            elif self._start(tag, raw_attributes) and tag in _RAW_TEXT_ENDS:
                start = pos
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
                self._add_raw_text(tag, html[start:pos])
        self._add_text(unescape(html[pos:]))

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "style" and self._open[-1].attributes.get("media", "all").lower() in (
            "",
            "all",
            "screen",
        ):
            self.style_sheets.append(text)
        elif tag == "title" and self.title is None and not self._depths["svg"]:
            self.title = " ".join(unescape(text).split())
        self._add_text(unescape(text) if tag == "textarea" else text)

    def _start(self, tag: str, raw_attributes: str = "") -> bool:
        """Handle a start tag and return whether it leaves a new element open."""
        if tag in _TABLE_PARTS and not self._depths["table"]:
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        elif tag == "a" and self._depths["a"]:
            self._end_formatting("a")
        if tag in BLOCKS:
            self._close({"p"}, _SCOPES)
        if tag in _TABLE_PARTS:
            self._prepare_table_for(tag)
        if tag in HEADINGS and self._open[-1].name in HEADINGS:
            self._pop()
        attribute_matches = _ATTRIBUTE.findall(raw_attributes) if raw_attributes else ()
        element = Element(
            tag,
            {
                key.lower(): "".join(value)
                for key, *value in reversed(attribute_matches)
            },
        )
        if tag in _VOID or (
            raw_attributes.endswith("/")
            and (tag in _FOREIGN or self._depth_of(_FOREIGN))
        ):
            self._open[-1].children.append(element)
            return False
        self._push(element)
        return True

    def _prepare_table_for(self, tag: str) -> None:
        """Pop the stack back to the nearest table context and insert any ``tbody`` or ``tr`` implied by ``tag``."""
        while self._open[-1].name not in ("table", "tr", "template", *ROW_GROUPS):
            self._pop()
        if tag in ("tr", *CELLS) and self._open[-1].name == "table":
            self._start("tbody")
        if tag in CELLS and self._open[-1].name in ROW_GROUPS:
            self._start("tr")

    def _end(self, tag: str) -> None:
        if self._open[-1].name == tag:
            self._pop()
        elif tag == "br":
            self._start("br")
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPES)
        elif tag == "template":
            self._close({tag}, frozenset())
        elif tag in _FORMATTING:
            self._end_formatting(tag)
        elif tag not in _INLINE_SCOPES:
            self._close({tag}, _INLINE_SCOPES)
        elif tag == "li":
            self._close(*_IMPLIED_END_TAGS[tag])
        elif (
            not self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPES)
            and tag == "p"
        ):
            self._open[-1].children.append(Element("p"))

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element but not its open blocks, like the HTML standard's adoption agency algorithm.

        Each block is reparented outside the element, and its existing children are wrapped in a clone of the element.
        """
        depth = self._depth_of({tag})
        block_depths = self._block_depths
        if depth <= self._depth_of(_SCOPES) or (
            len(block_depths) > _MAX_ADOPTED_BLOCKS
            and block_depths[-1 - _MAX_ADOPTED_BLOCKS] > depth
        ):
            return
        closed = self._open[depth:]
        formatting_elements = []
        self._pop_to(depth)
        for parent, element in pairwise(closed):
            if element.name in BLOCKS:
                parent.children.pop()
        for element in closed[1:]:
            if element.name in _FORMATTING:
                formatting_elements.append(element)
            elif element.name in BLOCKS:
                element.children = [
                    Element(tag, closed[0].attributes, element.children)
                ]
                self._reopen(formatting_elements)
                self._push(element)
                formatting_elements = []
        self._reopen(formatting_elements)

    def _reopen(self, formatting_elements: list[Element]) -> None:
        for element in formatting_elements[-_MAX_REOPENED_FORMATTING_TAGS:]:
            self._push(Element(element.name, element.attributes))

    def _depth_of(self, tags: Set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, tags: Set[str], scopes: Set[str]) -> bool:
        """Close the innermost open element matching ``tags`` if it is in scope, and return whether one was closed."""
        depth = self._depth_of(tags)
        if not depth or depth < self._depth_of(scopes):
            return False
        self._pop_to(depth)
        return True

    def _push(self, element: Element) -> None:
        self._depths[element.name].append(len(self._open))
        if element.name in BLOCKS:
            self._block_depths.append(len(self._open))
        self._open[-1].children.append(element)
        self._open.append(element)

    def _pop(self) -> None:
        tag = self._open.pop().name
        self._depths[tag].pop()
        if tag in BLOCKS:
            self._block_depths.pop()

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._pop()
