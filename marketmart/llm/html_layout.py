"""Render an HTML tree as plain text, approximating a browser's default styles."""

import re
import string
import textwrap
import unicodedata
from collections.abc import Container, Generator, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

from marketmart.llm.html_style import parse_inline_style, inline_style_sheets
from marketmart.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    tag_set,
)

# Tags grouped by default style: hidden, separated by a blank line, rendered on their own lines,
# lists, whitespace-preserving, and indented (width in columns).
_HIDDEN_TAGS = tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video"""
)
_PARAGRAPH_TAGS = HEADING_TAGS | tag_set(
    "blockquote dl figure hr listing p pre table xmp"
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | tag_set("caption legend option textarea tr")
_LIST_TAGS = tag_set("dir menu ol ul")
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_INDENTS = {"blockquote": 2, "dd": 2}

_BLOCK_DISPLAYS = tag_set("block flex flow-root grid list-item table table-row")
# Form controls, SVG text labels and the children of flex or grid containers are separated from
# their neighbours by a space, even if the source has no whitespace between them.
_SPACED_INLINE_TAGS = tag_set("button input select text")
_CONTAINER_DISPLAYS = tag_set("flex grid inline-flex inline-grid")

# Input types that display no text, and default labels for buttons without a value.
_TEXTLESS_INPUTS = tag_set("checkbox color file hidden image password radio range")
_DEFAULT_LABELS = {"reset": "Reset", "submit": "Submit"}

# Roman numerals for the digits 0 to 9, and the symbols to substitute for each decimal place.
_ROMAN_DIGITS = ["", "I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX"]
_ROMAN_PLACES = ("M??", "CDM", "XLC", "IVX")

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")

# Cap padding and spans so a malicious table cannot inflate the output. Text is never truncated.
_CELL_GAP = 2
_MAX_PADDED_WIDTH = 400
_MIN_WRAP_WIDTH = 20
_MAX_SPAN = 256
# Max nesting of list items, quotes and cells. Past it, indents stop growing and cells get own lines.
_MAX_PADDED_BOXES = 200

# Trampoline: a layout yields sub-layouts to finish before it resumes, which avoids deep recursion.
_Layout = Iterator["_Layout"]


class _Style(NamedTuple):
    """Style state inherited from the parent element."""

    visible: bool = True
    preformatted: bool = False
    numbering: "_Numbering | None" = None
    n_boxes: int = 0
    is_container: bool = False


class _Numbering:
    """Generates the bullet or number marker for each item in a list."""

    def __init__(self, element: Element):
        self.kind = element.attributes.get("type", "1") if element.tag == "ol" else None
        self.step = -1 if "reversed" in element.attributes else 1
        default_start = (
            sum(_has_tag(child, {"li"}) for child in element.children)
            if self.step < 0
            else 1
        )
        self.next = _get_int_attribute(element, "start", default_start)

    def marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.next)
        self.next = number + self.step
        if self.kind is None:
            return "- "
        return (
            f"{_format_list_number(number, item.attributes.get('type', self.kind))}. "
        )


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters (types 'a', 'A'), Roman numerals ('i', 'I') or decimal digits."""
    text = ""
    if list_type in ("a", "A"):
        remaining = number
        while remaining > 0:
            remaining, letter_idx = divmod(remaining - 1, len(string.ascii_uppercase))
            text = string.ascii_uppercase[letter_idx] + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for digit, symbols in zip(f"{number:04d}", _ROMAN_PLACES):
            text += _ROMAN_DIGITS[int(digit)].translate(str.maketrans("IVX", symbols))
    return (text.lower() if list_type.islower() else text) or str(number)


class _TextFlow:
    """Output text buffer. Breaks between blocks collapse to the largest one, like CSS margins."""

    def __init__(self):
        self._parts: list[str] = []
        self._breaks, self._space = 0, False

    def separate(self, n_breaks: int, needs_space: bool = False) -> None:
        self._breaks = max(self._breaks, n_breaks)
        self._space |= needs_space

    def break_line(self) -> None:
        self._breaks += 1

    def inline(self, text: str) -> None:
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        self.literal(text.strip(" "))
        self._space |= text.endswith(" ")

    def literal(self, text: str) -> None:
        content = text.rstrip("\n")
        if content:
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            self._parts.append(content)
            self._breaks, self._space = 0, False
        self._breaks += len(text) - len(content)

    def text(self) -> str:
        return "".join(self._parts)


def render(root: Element) -> str:
    """Return the visible text of a tree. Inlines the tree's style sheets as a side effect."""
    inline_style_sheets(root)
    flow = _TextFlow()
    stack = [_lay_out_all(root.children, _Style(), flow)]
    while stack:
        if child_layout := next(stack[-1], None):
            stack.append(child_layout)
        else:
            stack.pop()
    return flow.text().replace("\xa0", " ")


def _lay_out_all(
    nodes: Iterable[Element | str], style: _Style, flow: _TextFlow
) -> _Layout:
    for node in nodes:
        if isinstance(node, Element):
            yield _lay_out(node, style, flow)
        elif not style.visible:
            flow.inline(" ")
        elif style.preformatted:
            flow.literal(node)
        else:
            flow.inline(node.replace("\xad", ""))


def _render_box(
    nodes: Iterable[Element | str], style: _Style
) -> Generator[_Layout, None, str]:
    flow = _TextFlow()
    yield _lay_out_all(nodes, style._replace(n_boxes=style.n_boxes + 1), flow)
    return flow.text()


def _compute_style(element: Element, parent_style: _Style) -> _Style | None:
    """Return an element's computed style, or None if it is excluded from the layout."""
    tag = element.tag
    attributes = element.attributes
    inline_style = parse_inline_style(element)
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    if (
        tag in _HIDDEN_TAGS
        or inline_style.get("display", "none" if is_hidden else "") == "none"
    ):
        return None
    visible, preformatted, numbering, n_boxes, _ = parent_style
    if inline_style.get("visibility") in ("visible", "hidden", "collapse"):
        visible = inline_style["visibility"] == "visible"
    if "white-space" in inline_style:
        preformatted = inline_style["white-space"].startswith(("pre", "break-spaces"))
    elif tag in _PREFORMATTED_TAGS:
        preformatted = True
    numbering = _Numbering(element) if tag in _LIST_TAGS else numbering
    is_container = inline_style.get("display") in _CONTAINER_DISPLAYS
    return _Style(visible, preformatted, numbering, n_boxes, is_container)


def _count_line_breaks(element: Element, parent_style: _Style) -> int:
    tag = element.tag
    display = parse_inline_style(element).get("display", "")
    if display.startswith(("inline", "table-cell")):
        return 0
    if tag in _PARAGRAPH_TAGS or (tag in _LIST_TAGS and not parent_style.numbering):
        return 2
    return int(tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)


def _lay_out(node: Element, parent_style: _Style, flow: _TextFlow) -> _Layout:
    if not (style := _compute_style(node, parent_style)):
        return
    tag, children, n_breaks = (
        node.tag,
        node.children,
        _count_line_breaks(node, parent_style),
    )
    if tag == "details" and "open" not in node.attributes:
        children = [child for child in children if _has_tag(child, {"summary"})][:1]
    elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]
    elif tag == "input":
        children = [_get_input_label(node.attributes)]
    is_cell = parse_inline_style(node).get("display") == "table-cell"
    needs_space = parent_style.is_container or is_cell or tag in _SPACED_INLINE_TAGS

    flow.separate(n_breaks, needs_space)
    if tag == "br":
        flow.break_line()
    elif tag == "table" and style.n_boxes < _MAX_PADDED_BOXES:
        yield _lay_out_table(node, style, flow)
    elif n_breaks and (tag == "li" or tag in _INDENTS):
        numbering = style.numbering or _Numbering(node)
        marker = numbering.marker(node) if tag == "li" else " " * _INDENTS[tag]
        if style.n_boxes < _MAX_PADDED_BOXES:
            first_line, *other_lines = (yield from _render_box(children, style)).split(
                "\n"
            )
            if first_line or other_lines:
                indented = (line and " " * len(marker) + line for line in other_lines)
                flow.literal("\n".join([marker + first_line, *indented]))
        else:
            yield _lay_out_all([marker.lstrip(), *children], style, flow)
    else:
        yield _lay_out_all(children, style, flow)
    flow.separate(n_breaks, needs_space)


def _get_input_label(attributes: dict[str, str]) -> str:
    """Return the text displayed by an `input` element."""
    input_type = attributes.get("type", "").lower()
    if input_type in _TEXTLESS_INPUTS:
        return ""
    return attributes.get("value", _DEFAULT_LABELS.get(input_type)) or attributes.get(
        "placeholder", ""
    )


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _lay_out_table(table: Element, style: _Style, flow: _TextFlow) -> _Layout:
    hoisted_layouts: list[_Layout] = []

    def iter_children(
        parent: Element, parent_style: _Style, tags: Container[str]
    ) -> Iterator[tuple]:
        """Yield displayed children matching `tags`. Hoist other nodes (e.g. captions) above the table."""
        for child in parent.children:
            if not _has_tag(child, tags):
                hoisted_layouts.append(_lay_out_all([child], parent_style, flow))
            elif child_style := _compute_style(child, parent_style):
                yield child, child_style

    rows: list[list[_Cell]] = []
    group_order = {"thead": 0, "tbody": 1, "tfoot": 2}
    for group in sorted(
        iter_children(table, style, ROW_GROUP_TAGS),
        key=lambda pair: group_order[pair[0].tag],
    ):
        next_free_row: dict[int, int] = {}
        for row in iter_children(*group, {"tr"}):
            cells, column = [], 0
            for cell, cell_style in iter_children(*row, CELL_TAGS):
                while next_free_row.get(column, 0) > len(rows):
                    column += 1
                span = min(max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_SPAN)
                end_row = len(rows) + min(
                    _get_int_attribute(cell, "rowspan", 1), _MAX_SPAN
                )
                next_free_row.update(
                    dict.fromkeys(range(column, column + span), end_row)
                )
                if text := (yield from _render_box(cell.children, cell_style)):
                    cells.append(_Cell(column, span, text.split("\n")))
                column += span
            rows.append(cells)
    yield from hoisted_layouts
    flow.separate(1)
    flow.literal("\n".join(_align_rows(rows)))


def _compute_column_offsets(rows: list[list[_Cell]]) -> list[int]:
    """Return each column's start offset. A row's last cell may overflow, so it only needs a gap."""
    widths = [0] * max((row[-1].column + 1 for row in rows if row), default=0)
    for row in filter(None, rows):
        widths[row[-1].column] = _CELL_GAP
    for column, span, lines in sorted(
        (c for row in rows for c in row[:-1]), key=lambda c: c.span
    ):
        required_width = max(map(_display_width, lines)) + _CELL_GAP
        widths[column + span - 1] += max(
            0, required_width - sum(widths[column : column + span])
        )
    return list(accumulate(widths[:-1], initial=0))


def _wrap_rows(rows: list[list[_Cell]]) -> list[list[_Cell]]:
    """Wrap long lines, giving each column an equal share of the maximum padded width."""
    n_columns = len({cell.column for row in rows for cell in row})
    width = max(_MAX_PADDED_WIDTH // n_columns - _CELL_GAP, _MIN_WRAP_WIDTH)
    wrapper = textwrap.TextWrapper(
        width, break_long_words=False, break_on_hyphens=False
    )

    def wrap_cell(cell: _Cell) -> _Cell:
        parts = (
            wrapper.wrap(line) if len(line) > width else [line] for line in cell.lines
        )
        return cell._replace(lines=[line for part in parts for line in part or [""]])

    return [[*map(wrap_cell, row[:-1]), *row[-1:]] for row in rows]


def _align_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table with its cells left-aligned in columns.

    Columns expand to fit their cells. Cells are wrapped only if the table would be too wide.
    """
    if (offsets := _compute_column_offsets(rows))[-1] > _MAX_PADDED_WIDTH:
        offsets = _compute_column_offsets(rows := _wrap_rows(rows))
    offsets = [min(offset, _MAX_PADDED_WIDTH) for offset in offsets]
    for row in filter(None, rows):
        height = max(len(cell.lines) for cell in row)
        lines, line_widths = [""] * height, [0] * height
        for cell in row:
            for line_idx, text in enumerate(cell.lines):
                min_padding = _CELL_GAP if line_widths[line_idx] else 0
                padding = (
                    max(offsets[cell.column] - line_widths[line_idx], min_padding)
                    if text
                    else 0
                )
                lines[line_idx] += " " * padding + text
                line_widths[line_idx] += padding + _display_width(text)
        yield from lines


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )


def _has_tag(node: Element | str, tags: Container[str]) -> bool:
    return isinstance(node, Element) and node.tag in tags


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
