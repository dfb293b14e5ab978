"""Render a page's visible text with block spacing, list markers, indentation and aligned table columns."""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from yenbook.llm.html_styles import Styles, page_styles
from yenbook.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    ParsedPage,
)

_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script style template "
    "title video".split()
)
_PREFORMATTED = frozenset("listing pre textarea xmp".split())
_MARGIN_TAGS = (
    HEADINGS
    | LISTS
    | _PREFORMATTED
    | frozenset("blockquote dl figure hr p table".split())
)
_LINE_BREAK_TAGS = BLOCKS | frozenset("caption optgroup option".split())
_INLINE_BLOCK_TAGS = frozenset("button select".split())
_BLOCK_DISPLAYS = frozenset("block flex grid list-item table table-row".split())

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f\r]+")

# Without a limit, one long cell or a run of unclosed tags could make the output mostly whitespace.
MAX_PADDING = 256
_CELL_SEPARATOR = " | "
# Maximum colspan allowed by the HTML standard.
_MAX_SPAN = 1000

# A render task is a generator that yields its children's tasks. Each runs to completion before the parent resumes.
_Work = Iterator["_Work"]


class _InheritedStyle(NamedTuple):
    styles: Styles
    is_visible: bool = True
    keeps_spaces: bool = False
    in_list: bool = False


class _TextFlow:
    """A buffer of rendered lines that collapses margins between blocks.

    Margins are dropped at the start and end of the flow and of each indented block.
    """

    def __init__(self, most_padding: float):
        self.most_padding = most_padding
        # Pending markers for open indented blocks with no output yet, and indent widths for the other open blocks.
        self._markers: list[str] = []
        self._indents = [0]
        self._lines: list[str] = []
        self._line: list[str] = []
        self._wants_space = self._wants_blank_line = False

    def add_words(self, text: str) -> None:
        collapsed = (
            text
            if text.isprintable() and "  " not in text
            else _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        )
        if words := collapsed.strip(" "):
            self._wants_space |= collapsed[0] == " "
            self._extend_line(words)
        self._wants_space |= collapsed[-1] == " "

    def add_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if line:
                self._extend_line(line)

    def add_lines(self, lines: list[str]) -> None:
        self.end_block()
        for line in lines:
            self._extend_line(line)
            self.break_line()

    def break_line(self) -> None:
        line = "".join(self._line).replace("\xa0", " ").replace("\xad", "").rstrip()
        self._line, self._wants_space = [], False
        if line:
            if self._wants_blank_line and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines.append(
                " " * min(self._indents[-1], self.most_padding)
                + "".join(self._markers)
                + line
            )
            self._indents[-1:] = accumulate(
                map(len, self._markers), initial=self._indents[-1]
            )
            self._markers, self._wants_blank_line = [], False
        elif self._lines and not self._markers:
            self._lines.append("")

    def end_block(self, blank_line: bool = False) -> None:
        if self._line:
            self.break_line()
        self._wants_blank_line |= blank_line and not self._markers

    def indented(self, marker: str, content: _Work) -> _Work:
        """Render ``content`` as a block with ``marker`` on its first line and a hanging indent on the rest."""
        self.end_block()
        self._markers.append(marker)
        yield content
        self.end_block()
        if self._markers:
            self._markers.pop()
        else:
            self._indents.pop()
            self.finish()

    def finish(self) -> list[str]:
        self.end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        self._wants_blank_line = False
        return self._lines

    def _extend_line(self, text: str) -> None:
        self._line.append(f" {text}" if self._wants_space and self._line else text)
        self._wants_space = False


def visible_text(page: ParsedPage, most_padding: int | None = MAX_PADDING) -> str:
    """Render all text that a browser would display, without line wrapping.

    Indentation is capped at ``most_padding``, and a table cell that would need more padding than that is left
    unpadded. Pass ``None`` to disable the limit and align everything exactly.
    """
    flow = _TextFlow(math.inf if most_padding is None else most_padding)
    task_stack = [_render_children(page.root, flow, _InheritedStyle(page_styles(page)))]
    while task_stack:
        if child_task := next(task_stack[-1], None):
            task_stack.append(child_task)
        else:
            task_stack.pop()
    return "\n".join(flow.finish())


def _resolve_style(
    element: Element, parent_style: _InheritedStyle
) -> tuple[_InheritedStyle | None, str | None]:
    """Return the style the element's children inherit (``None`` if it is not rendered) and its declared display."""
    tag, attributes = element.name, element.attributes
    properties, styles = parent_style.styles.enter(element)
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = properties.get("display", "none" if is_hidden else None)
    if tag in _NON_RENDERED_TAGS or display == "none":
        return None, display
    if (
        not properties
        and styles is parent_style.styles
        and tag not in _PREFORMATTED
        and tag != "li"
    ):
        return parent_style, display
    is_visible = {"visible": True, "hidden": False, "collapse": False}.get(
        properties.get("visibility"), parent_style.is_visible
    )
    white_space = properties.get(
        "white-space",
        "pre" if tag in _PREFORMATTED or parent_style.keeps_spaces else "normal",
    )
    return (
        _InheritedStyle(
            styles,
            is_visible,
            white_space.startswith("pre"),
            parent_style.in_list or tag == "li",
        ),
        display,
    )


def _render_children(
    parent: Element, flow: _TextFlow, parent_style: _InheritedStyle
) -> _Work:
    children = parent.children
    step = 1
    item_number = 1
    if parent.name == "details" and "open" not in parent.attributes:
        children = _filter_by_tag(children, {"summary"})[:1]
    elif parent.name == "ol":
        step = -1 if "reversed" in parent.attributes else 1
        item_number = _number(
            parent, "start", len(_filter_by_tag(children, {"li"})) if step < 0 else 1
        )
    for child in children:
        if isinstance(child, str):
            add_text = (
                flow.add_verbatim if parent_style.keeps_spaces else flow.add_words
            )
            add_text(child if parent_style.is_visible else " ")
            continue
        style, display = _resolve_style(child, parent_style)
        if style and child.name == "li" and display in (None, "list-item"):
            item_number = _number(child, "value", item_number)
            marker = f"{item_number}. " if parent.name == "ol" else "- "
            yield flow.indented(marker, _render_children(child, flow, style))
            item_number += step
        elif style:
            yield _render(child, display, flow, style)


def _render(
    element: Element, display: str | None, flow: _TextFlow, style: _InheritedStyle
) -> _Work:
    tag = element.name
    is_block = (
        display in _BLOCK_DISPLAYS
        if display
        else tag in _LINE_BREAK_TAGS or tag in _MARGIN_TAGS
    )
    has_margin = tag in _MARGIN_TAGS and not (tag in LISTS and style.in_list)
    if is_block:
        flow.end_block(has_margin)
    elif tag in _INLINE_BLOCK_TAGS:
        flow.add_words(" ")
    if tag == "br":
        flow.break_line()
    elif tag == "table":
        yield _render_table(element, flow, style)
    elif tag in ("blockquote", "dd"):
        yield flow.indented("  ", _render_children(element, flow, style))
    else:
        yield _render_children(element, flow, style)
    if is_block:
        flow.end_block(has_margin)
    elif tag == "li" or tag in _INLINE_BLOCK_TAGS or display == "table-cell":
        flow.add_words(" ")


def _filter_by_tag(children: list[Element | str], tags: set[str]) -> list[Element]:
    return [
        child for child in children if isinstance(child, Element) and child.name in tags
    ]


def _number(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and re.match(
        r"\s*(-?[0-9]{1,9})", element.attributes[attribute]
    )
    return int(match[1]) if match else default


class _Cell(NamedTuple):
    element: Element
    inherited: _InheritedStyle


def _render_table(table: Element, flow: _TextFlow, style: _InheritedStyle) -> _Work:
    rows: list[list[_Cell]] = []
    yield _collect_rows(table, rows, flow, style)
    grid = list(_assign_cell_columns(rows))
    if all(row.keys() == {0} for row in grid):
        # A single column needs no alignment. Render it directly to avoid copying its lines at every nesting level.
        for row in grid:
            yield flow.indented(
                "", _render_children(row[0].element, flow, row[0].inherited)
            )
        return
    rendered_rows: list[dict[int, list[str]]] = [{} for _ in grid]
    for row, rendered_row in zip(grid, rendered_rows):
        for column, cell in row.items():
            cell_flow = _TextFlow(flow.most_padding)
            yield _render_children(cell.element, cell_flow, cell.inherited)
            rendered_row[column] = cell_flow.finish()
    flow.add_lines(_align_rows(rendered_rows, flow.most_padding))


def _collect_rows(
    parent: Element,
    rows: list[list[_Cell]],
    flow: _TextFlow,
    parent_style: _InheritedStyle,
) -> _Work:
    """Append the table rows under ``parent`` to ``rows``, with header rows first and footer rows last.

    Captions and other content outside of cells are rendered to ``flow``, so they appear before the table.
    """
    sections: dict[str, list[list[_Cell]]] = {"thead": [], "tbody": [], "tfoot": []}
    cells = []
    for child in parent.children:
        if isinstance(child, str) or child.name not in ("tr", *ROW_GROUPS, *CELLS):
            yield _render_children(Element("div", children=[child]), flow, parent_style)
        elif style := _resolve_style(child, parent_style)[0]:
            if child.name in CELLS:
                cells.append(_Cell(child, style))
            else:
                yield _collect_rows(
                    child, sections.get(child.name, sections["tbody"]), flow, style
                )
    rows += [row for section in ([cells], *sections.values()) for row in section if row]


def _assign_cell_columns(rows: list[list[_Cell]]) -> Iterator[dict[int, _Cell]]:
    """Yield each row's cells keyed by starting column, skipping columns occupied by an earlier rowspan."""
    occupied = bytearray()
    spans_by_last_row = defaultdict(list)
    for row_index, row in enumerate(rows):
        cells_by_column, end = {}, 0
        for cell in row:
            start = (
                free_column
                if (free_column := occupied.find(0, end)) >= 0
                else len(occupied)
            )
            end = start + min(max(_number(cell.element, "colspan", 1), 1), _MAX_SPAN)
            cells_by_column[start], occupied[start:end] = cell, b"\1" * (end - start)
            spans_by_last_row[
                row_index + max(_number(cell.element, "rowspan", 1), 1) - 1
            ].append((start, end))
        for start, end in spans_by_last_row.pop(row_index, ()):
            occupied[start:end] = bytes(end - start)
        yield cells_by_column


def _align_rows(rows: list[dict[int, list[str]]], most_padding: float) -> list[str]:
    """Format table rows as aligned lines, slicing the padding and separators from a blank template row."""
    widths: defaultdict[int, int] = defaultdict(int)
    for column, cell_lines in (cell for row in rows for cell in row.items()):
        widths[column] = max([widths[column], *map(_display_width, cell_lines)])
    columns = sorted(widths)
    blank_row = _CELL_SEPARATOR.join(" " * widths[column] for column in columns)
    offsets = dict(
        zip(
            columns,
            accumulate(
                (widths[column] + len(_CELL_SEPARATOR) for column in columns), initial=0
            ),
        )
    )
    lines = []
    for row in rows:
        height = max(map(len, row.values()))
        line_parts = [[] for _ in range(height)]
        line_ends = [0] * height
        for column, cell_lines in row.items():
            for i, text in enumerate(cell_lines):
                if text:
                    within_limit = (
                        offsets[column] - line_ends[i] - len(_CELL_SEPARATOR)
                        <= most_padding
                    )
                    line_parts[i] += [
                        (
                            blank_row[line_ends[i] : offsets[column]]
                            if within_limit
                            else _CELL_SEPARATOR
                        ),
                        text,
                    ]
                    line_ends[i] = offsets[column] + _display_width(text)
        lines += map("".join, line_parts)
    return lines


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )
