"""Render the visible content of an HTML element tree as plain text."""

import re
from collections.abc import Iterator
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from notecast.llm.kernels.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
)

# Browser defaults for which elements are hidden, have margins or preserve whitespace.
HIDDEN_TAGS = set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
PREFORMATTED_TAGS = {"pre", "textarea", "xmp"}
INDENTED_TAGS = {"blockquote", "dd"}
# Inline elements that render in their own box, which separates them from adjacent text.
INLINE_BLOCK_TAGS = {"button", "text"}
ROMAN_NUMERALS = dict(
    M=1000, CM=900, D=500, CD=400, C=100, XC=90, L=50, XL=40, X=10, IX=9, V=5, IV=4, I=1
)
WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
# These layout limits keep padding proportional to the text size. They never truncate text.
MAX_INDENT = 16
MAX_TABLE_DEPTH = 8
MAX_COLUMN_WIDTH = 60
MAX_ALIGNED_COLUMNS = 40


class TextBuffer:
    """Output buffer that defers line breaks and spaces until more text is written."""

    def __init__(self):
        self.parts, self.margins = [], []
        self.breaks, self.space = 0, False

    def gap(self, line_breaks: int) -> None:
        self.breaks = max(self.breaks, line_breaks)

    def put(self, text: str) -> None:
        if self.breaks or not self.parts:
            margins = self.margins[-MAX_INDENT:]
            self.parts.append(
                "\n" * (self.breaks if self.parts else 0) + "".join(margins)
            )
            # A list marker appears only on the first line of its item.
            self.margins[-MAX_INDENT:] = [" " * len(margin) for margin in margins]
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text.replace("\xa0", " "))
        self.breaks, self.space = 0, False

    def flow(self, text: str) -> None:
        text = WHITESPACE_PATTERN.sub(" ", text)
        self.space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self.space = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            self.breaks += line_index > 0
            if line:
                self.put(line)

    def text(self) -> str:
        return "\n".join(
            line.rstrip() for line in "".join(self.parts).split("\n")
        ).strip("\n")


class Cell(NamedTuple):
    page: TextBuffer
    columns: int
    rows: int


class ListMarkers:
    """Generates the bullet or number for each item in a list."""

    def __init__(self, element: Element):
        self.style = (
            element.attributes.get("type", "1") if element.tag == "ol" else None
        )
        self.step = -1 if "reversed" in element.attributes else 1
        num_items = sum(
            not isinstance(child, str) and child.tag == "li"
            for child in element.children
        )
        self.following = _parse_int_attribute(
            element, "start", num_items if self.step < 0 else 1
        )

    def mark(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self.following)
        self.following = number + self.step
        return (
            "- "
            if self.style is None
            else f"{_format_list_number(number, self.style)}. "
        )


class RenderContext(NamedTuple):
    """Inherited rendering state: output buffer, style, and nearest enclosing list and table."""

    page: TextBuffer
    visible: bool = True
    verbatim: bool = False
    markers: ListMarkers | None = None
    rows: list[list[Cell]] | None = None
    tables: int = 0


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    value = element.attributes.get(name, "").strip()
    return int(value) if re.fullmatch(r"-?[0-9]{1,9}", value) else default


def _format_list_number(number: int, style: str) -> str:
    """Format ``number`` as letters or Roman numerals per ``style``, falling back to digits."""
    text = ""
    if style in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            text = chr(ord("A") + letter_index) + text
    elif style in ("i", "I") and 0 < number < 4000:
        for numeral, value in ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            text += numeral * count
    return (text.lower() if style.islower() else text) or str(number)


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(c) else 2 if east_asian_width(c) in "WF" else 1 for c in text
    )


def _format_table_lines(rows: list[list[Cell]]) -> Iterator[str]:
    """Yield table lines with left-aligned columns separated by at least two spaces."""
    grid, occupied_until = [], {}
    for row_index, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            col_span = range(column, min(column + cell.columns, MAX_ALIGNED_COLUMNS))
            occupied_until.update(dict.fromkeys(col_span, row_index + cell.rows))
            if text := cell.page.text():
                cells.append((col_span.start, col_span.stop, text.split("\n")))
            column = col_span.stop
        grid.append(cells)
    col_offsets = [0] * (MAX_ALIGNED_COLUMNS + 1)
    for start_col, end_col, lines in sorted(
        (cell for row in grid for cell in row), key=lambda c: c[1]
    ):
        min_offset = (
            col_offsets[start_col]
            + min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH)
            + 2
        )
        if start_col < end_col and min_offset > col_offsets[end_col]:
            col_offsets[end_col:] = [min_offset] * len(col_offsets[end_col:])
    for cells in filter(None, grid):
        height = max(len(lines) for _, _, lines in cells)
        parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for start_col, _, lines in cells:
            for i, line in enumerate(lines):
                padding = max(
                    col_offsets[start_col] - line_widths[i], 2 if parts[i] else 0
                )
                parts[i] += [" " * padding, line]
                line_widths[i] += padding + _display_width(line)
        yield from map("".join, parts)


def _count_line_breaks(tag: str, display: str | None, context: RenderContext) -> int:
    """Return the line breaks around an element: 0 for inline, 1 for block, 2 for a blank line."""
    if display and (display.startswith("inline") or display == "contents"):
        return 0
    if tag in BLANK_LINE_TAGS:
        return 1 if tag in LIST_TAGS and context.markers else 2
    if tag in CELL_TAGS:
        return int(context.tables > MAX_TABLE_DEPTH)
    is_block = display in ("block", "flex", "grid", "list-item", "table", "table-row")
    return int(is_block or tag in BLOCK_TAGS or tag in ("caption", "option"))


def _build_child_context(
    element: Element, style: dict[str, str], context: RenderContext
) -> RenderContext:
    """Return the context for an element's children, appending rows and cells to their table."""
    tag = element.tag
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if tag in PREFORMATTED_TAGS or "white-space" in style:
        context = context._replace(
            verbatim=style.get("white-space", "pre").startswith("pre")
        )
    if tag in LIST_TAGS:
        return context._replace(markers=ListMarkers(element))
    if tag == "table":
        return context._replace(rows=[], tables=context.tables + 1)
    if context.tables > MAX_TABLE_DEPTH:
        return context
    if tag == "tr":
        context.rows.append([])
    if tag in CELL_TAGS:
        spans = (
            max(_parse_int_attribute(element, name, 1), 1)
            for name in ("colspan", "rowspan")
        )
        context.rows[-1].append(Cell(TextBuffer(), *spans))
        return context._replace(page=context.rows[-1][-1].page, markers=None)
    return context


def _render_element(
    element: Element, parent_ctx: RenderContext
) -> Iterator[tuple[Element, RenderContext]]:
    """Render one element, yielding each child element and its context for the caller to render."""
    tag = element.tag
    attributes = element.attributes
    buffer = parent_ctx.page
    style = (
        dict(CSS_DECLARATION_PATTERN.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    is_closed = tag in ("details", "dialog") and "open" not in attributes
    is_hidden = "hidden" in attributes or is_closed and tag == "dialog"
    if (
        tag in HIDDEN_TAGS
        or style.get("display", "none" if is_hidden else None) == "none"
    ):
        return
    line_breaks = _count_line_breaks(tag, style.get("display"), parent_ctx)
    child_ctx = _build_child_context(element, style, parent_ctx)
    buffer.gap(line_breaks)
    buffer.breaks += tag == "br"
    buffer.space |= tag in INLINE_BLOCK_TAGS
    margin = "  " * (tag in INDENTED_TAGS)
    if tag == "li" and line_breaks:
        margin = parent_ctx.markers.mark(element) if parent_ctx.markers else "- "
    if margin:
        buffer.margins.append(margin)
    for i, child in enumerate(element.children):
        if not isinstance(child, str):
            if not is_closed or child.tag == "summary":
                yield child, child_ctx
        elif child_ctx.visible and not is_closed:
            text = (
                child.removeprefix("\n")
                if i == 0 and tag in PREFORMATTED_TAGS
                else child
            )
            (child_ctx.page.verbatim if child_ctx.verbatim else child_ctx.page.flow)(
                text
            )
    if tag == "table":
        buffer.gap(1)
        buffer.verbatim("\n".join(_format_table_lines(child_ctx.rows)))
    if margin:
        buffer.margins.pop()
    buffer.gap(line_breaks)
    buffer.space |= tag in INLINE_BLOCK_TAGS


def render(root: Element) -> str:
    """Return the visible text of a tree, using an explicit stack to allow any nesting depth."""
    buffer = TextBuffer()
    stack = [_render_element(root, RenderContext(buffer))]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        else:
            stack.append(_render_element(*child))
    return buffer.text()
