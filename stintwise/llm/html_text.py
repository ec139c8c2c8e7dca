"""Extract all visible text from web pages, laid out as in a text-mode browser."""

import re
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from stintwise.llm.arrow import elementwise, with_computed_fields
from stintwise.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_SECTION_TAGS,
    Element,
    parse,
)
from stintwise.llm.words import to_utf8

# Block elements that browsers render with top and bottom margins.
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}
# Flex and grid children are separate boxes, so their text must not merge into one word.
_FLEX_GRID_DISPLAYS = {"flex", "grid", "inline-flex", "inline-grid"}
_INDENTED_TAGS = {"blockquote", "dd"}
_COLUMN_GAP = 2
# These limit padding but never truncate text: wider cells overflow, and extra columns are not aligned.
_MAX_COLUMN_WIDTH = 80
_MAX_ALIGNED_COLUMNS = 64
# Fraction of a cell's unused width that becomes left padding.
_ALIGNMENTS = {"center": 0.5, "right": 1, "end": 1}
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_SPACES = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add `title` and visible `text` columns to `pages`, replacing any existing ones. Does not shuffle.

    Blocks start on a new line; paragraphs, headings, lists and tables are separated by a blank line. List
    items are prefixed with `-` or their number or letter, nested lists are indented, table cells are aligned
    in columns, and preformatted text keeps its whitespace. Navigation and footers are kept because they are
    visible. Scripts, styles, comments, templates, and content hidden by `hidden` or the page's own CSS
    are excluded.

    A null or empty page yields empty text and a null title. Malformed markup never loses text, regardless
    of length or nesting depth. Duplicate rows are preserved, and empty input yields no rows.
    """
    fields = pa.schema({"title": pa.string(), "text": pa.string()})
    return with_computed_fields(
        pages,
        to_utf8(html),
        fields,
        elementwise(lambda page: render(page.decode(errors="replace"))),
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    body, title = parse(html)
    return title, "\n".join(_render_content(body))


class _LineBuffer:
    """Accumulates a block's lines. Blank lines are deferred until text follows, so none are leading or trailing."""

    def __init__(self, in_list: bool):
        self.in_list = in_list
        self.lines: list[str] = []
        self.line: list[str] = []
        self.owed = 0
        self.number = None
        self.step = 1
        self.numerals = "1"

    def add(self, parent: Element, nodes: list[Element | str] | None = None) -> None:
        """Render the children of `parent`, or only the subset in `nodes` if given."""
        add_text = self._add_preformatted if parent.preformatted else self._add_words
        for node in parent.children if nodes is None else nodes:
            if isinstance(node, str):
                add_text(node)
            elif node.tag == "br":
                self._break_line()
            elif node.display in _BLOCK_DISPLAYS or node.tag in ("option", "table"):
                self._add_block(node)
            elif node.display == "table-cell" or parent.display in _FLEX_GRID_DISPLAYS:
                self._add_words(" ")
                self.add(node)
                self._add_words(" ")
            else:
                self.add(node)

    def end_line(self) -> bool:
        """Flush the current line and return whether it contained any text."""
        line = "".join(self.line).replace("\xa0", " ").rstrip()
        self.line = []
        self._extend([line] if line else [])
        return bool(line)

    def _add_words(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def _add_preformatted(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self._break_line()
            self.line.append(line)

    def _add_block(self, block: Element) -> None:
        margin = block.tag in _MARGIN_TAGS and not (
            self.in_list and block.tag in LIST_TAGS
        )
        self.end_line()
        self.owed = max(self.owed, margin)
        if block.tag == "table":
            self._add_table(block)
        elif block.tag in LIST_TAGS:
            self._add_list(block)
        elif block.tag == "li":
            self._extend(
                _indent_lines(_render_content(block, in_list=True), self._marker(block))
            )
        elif block.tag in _INDENTED_TAGS:
            self._extend(_indent_lines(_render_content(block), "  "))
        else:
            self.add(block)
        self.end_line()
        self.owed = max(self.owed, margin)

    def _add_list(self, list_element: Element) -> None:
        outer_numbering = self.number, self.step, self.numerals
        self.numerals = list_element.attributes.get("type", "1")
        self.step = -1 if "reversed" in list_element.attributes else 1
        default_start = (
            1 if self.step > 0 else len(_find_children(list_element, {"li"}))
        )
        self.number = (
            _get_int_attribute(list_element, "start", default_start)
            if list_element.tag == "ol"
            else None
        )
        self.add(list_element)
        self.number, self.step, self.numerals = outer_numbering

    def _marker(self, item: Element) -> str:
        if self.number is None:
            return "- "
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return (
            _format_list_number(number, item.attributes.get("type", self.numerals))
            + ". "
        )

    def _add_table(self, table: Element) -> None:
        sections = sorted(
            _find_children(table, TABLE_SECTION_TAGS),
            key=lambda section: ["thead", "tbody", "tfoot"].index(section.tag),
        )
        rows = [row for section in sections for row in _find_children(section, {"tr"})]
        # Misplaced content outside the cells is rendered before the table (HTML foster parenting).
        for container in [table, *sections, *rows]:
            table_part_tags = CELL_TAGS | TABLE_SECTION_TAGS | {"caption", "tr"}
            self.add(
                container,
                [
                    node
                    for node in container.children
                    if isinstance(node, str) or node.tag not in table_part_tags
                ],
            )
        self.end_line()
        for caption in _find_children(table, {"caption"}):
            self._extend(_render_content(caption))
        self._extend(_render_grid(_build_grid(rows)))

    def _break_line(self) -> None:
        if not self.end_line():
            self.owed += 1

    def _extend(self, lines: list[str]) -> None:
        if lines:
            self.lines += [""] * self.owed * bool(self.lines) + lines
            self.owed = 0


def _render_content(element: Element, in_list: bool = False) -> list[str]:
    buffer = _LineBuffer(in_list)
    buffer.add(element)
    buffer.end_line()
    return buffer.lines


class _Cell(NamedTuple):
    """A rendered table cell spanning from `column` (inclusive) to `end` (exclusive)."""

    column: int
    end: int
    lines: list[str]
    alignment: float


def _build_grid(rows: list[Element]) -> list[list[_Cell]]:
    grid, occupied_until = [], {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell in _find_children(row, CELL_TAGS):
            while occupied_until.get(column, 0) > row_index:
                column += 1
            end = min(
                column + max(_get_int_attribute(cell, "colspan", 1), 1),
                _MAX_ALIGNED_COLUMNS,
            )
            end_row = row_index + (_get_int_attribute(cell, "rowspan", 1) or len(rows))
            occupied_until |= dict.fromkeys(range(column, end), end_row)
            cells.append(
                _Cell(
                    column,
                    end,
                    _render_content(cell),
                    _ALIGNMENTS.get(cell.align or row.align, 0),
                )
            )
            column = end
        grid.append(cells)
    return grid


def _render_grid(grid: list[list[_Cell]]) -> list[str]:
    widths = [0] * _MAX_ALIGNED_COLUMNS
    non_empty_cells = (
        cell
        for cells in grid
        for cell in cells
        if cell.lines and cell.column < cell.end
    )
    for column, end, lines, _ in sorted(
        non_empty_cells, key=lambda cell: cell.end - cell.column
    ):
        required_width = (
            min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[end - 1] += max(required_width - sum(widths[column:end]), 0)
    offsets = [0, *accumulate(widths)]

    rendered = []
    for cells in grid:
        height = max((len(cell.lines) for cell in cells), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for column, end, lines, alignment in cells:
            for index, line in enumerate(lines):
                if line:
                    unused_width = max(
                        offsets[end]
                        - offsets[column]
                        - _COLUMN_GAP
                        - _display_width(line),
                        0,
                    )
                    start = offsets[column] + int(alignment * unused_width)
                    padding = max(
                        start - line_widths[index],
                        _COLUMN_GAP if line_parts[index] else 0,
                    )
                    line_parts[index].append(" " * padding + line)
                    line_widths[index] += padding + _display_width(line)
        rendered += map("".join, line_parts)
    return rendered


def _format_list_number(number: int, list_type: str) -> str:
    """Format `number` as letters or Roman numerals per the list's `type`, falling back to decimal if out of range."""
    text = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            text = chr(ord("a") + letter_index) + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for numeral, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            text += numeral * count
    return (text.upper() if list_type.isupper() else text) or str(number)


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    return [
        line and (" " * len(marker) if index else marker) + line
        for index, line in enumerate(lines)
    ]


def _find_children(element: Element, tags: set[str]) -> list[Element]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) and child.tag in tags
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the width of `line` in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(character) else 1 + (east_asian_width(character) in "WF")
        for character in line
    )
