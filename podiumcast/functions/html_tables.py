"""Parse HTML tables into cells with row and column spans, and flatten and search their headers.

Spans are never expanded here, so memory usage scales with page length rather than span size.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser
from itertools import pairwise, takewhile
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_CELL_TAGS = {"td", "th"}
_SECTION_TAGS = {"thead", "tbody", "tfoot", "caption", "colgroup"}
_TABLE_PART_TAGS = {*_CELL_TAGS, "tr", *_SECTION_TAGS}
# Maps each start tag to the open elements it implicitly closes, since HTML makes some end tags optional.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_CELL_TAGS, {*_CELL_TAGS, "caption", "colgroup"}),
    "tr": {*_CELL_TAGS, "tr", "caption", "colgroup"},
    **dict.fromkeys(_SECTION_TAGS, _TABLE_PART_TAGS),
    **dict.fromkeys(["p", "div", "h1", "h2", "h3", "ul", "ol"], {"p"}),
    "table": {"p", "table"},
}
# Elements that never have content.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADER_ROWS = 2

_WHITE_SPACE = re.compile(r"[ \t\n\r\f]+")
_SPAN = re.compile(r"\s*\+?0*([1-9][0-9]{0,8})")
# Matches an explicitly closed cell with no span or style attributes that contains only text or a single link.
_PLAIN_ATTRIBUTES = r'(?: (?!colspan=|rowspan=|style=)[a-z][a-z-]*+="[^"<>]*+")*+'
_PLAIN_CELL = re.compile(
    rf"<(t[dh]){_PLAIN_ATTRIBUTES}>(<a{_PLAIN_ATTRIBUTES}>)?(?P<text>[^<]*+)(?(2)</a>)</\1>"
)
_MAX_COLUMN_INDEX = 2**31 - 1
_CHUNK_BYTES = 1 << 18

_TABLE_SCHEMA = """
    in_comment boolean,
    header array<struct<first_col: int, last_col: int, top: string, low: string>>,
    n_rows int,
    cells array<struct<first_row: int, last_row: int, first_col: int, last_col: int, text: string>>"""


@dataclass
class _Cell:
    """A cell's spans and the index range of its content in the page's text fragments."""

    colspan: int
    rowspan: int
    start: int
    end: int | None = None


class PlacedCell(NamedTuple):
    """A cell's text and the row and column ranges it covers (1-based, inclusive)."""

    first_row: int
    last_row: int
    first_col: int
    last_col: int
    text: str


class _Element(NamedTuple):
    """An open element with its current table and row. ``cell`` is set only if the element itself is a cell."""

    tag: str = ""
    hidden: bool = False
    table: list | None = None
    row: list | None = None
    cell: _Cell | None = None


def _parse_span(text: str | None) -> int:
    match = text and _SPAN.match(text)
    return int(match[1]) if match else 1


class Page(HTMLParser):
    """HTML parser that collects a page's visible tables and comments in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.tables: list[list[list[_Cell]]] = []
        self.comments: list[str] = []
        self._open = [_Element()]
        self._pieces: list[str] = []
        self.feed(html)
        self.close()

    def _reach(self, tag: str):
        """Yield the stack positions of the open elements that ``tag`` can close, innermost first."""
        for position in range(len(self._open) - 1, 0, -1):
            enclosing_tag = self._open[position].tag
            yield position
            if enclosing_tag == "table" or (
                enclosing_tag in _CELL_TAGS and tag not in _TABLE_PART_TAGS
            ):
                return

    def _close(self, position: int) -> None:
        for element in self._open[position:]:
            if element.cell:
                element.cell.end = len(self._pieces)
        del self._open[position:]

    def parse_starttag(self, start):
        """Parse consecutive plain cells in bulk. They make up most of a page, and tag-by-tag parsing is much slower."""
        (tag, hidden, _, row, _), end = self._open[-1], start
        if tag == "tr" and row is not None and not hidden:
            while match := _PLAIN_CELL.match(self.rawdata, end):
                row.append(_Cell(1, 1, len(self._pieces), len(self._pieces) + 1))
                self._pieces.append(unescape(match["text"]))
                end = match.end()
        return end if end > start else super().parse_starttag(start)

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            return
        if tag in _IMPLIED_END_TAGS and not (
            tag in _CELL_TAGS and self._open[-1].tag == "tr"
        ):
            if to_close := [
                pos
                for pos in self._reach(tag)
                if self._open[pos].tag in _IMPLIED_END_TAGS[tag]
            ]:
                self._close(to_close[-1])
        if (
            tag in _CELL_TAGS
            and self._open[-1].table is not None
            and self._open[-1].row is None
        ):
            self.handle_starttag("tr", [])

        attributes = dict(reversed(attrs))
        (_, hidden, table, row, _), cell = self._open[-1], None
        if style := attributes.get("style"):
            hidden = hidden or "display:none" in _WHITE_SPACE.sub("", style).lower()
        if tag == "table":
            table, row = [], None
            if not hidden:
                self.tables.append(table)
        elif tag == "tr" and table is not None:
            row = []
            if not hidden:
                table.append(row)
        elif tag in _CELL_TAGS and row is not None and not hidden:
            cell = _Cell(
                _parse_span(attributes.get("colspan")),
                _parse_span(attributes.get("rowspan")),
                len(self._pieces),
            )
            row.append(cell)
        self._open.append(_Element(tag, hidden, table, row, cell))

    def handle_endtag(self, tag):
        if self._open[-1].tag == tag:
            self._close(-1)
            return
        # Like </tr>, </table> must match its start tag even if an unclosed cell lies in between.
        for position in self._reach("tr" if tag == "table" else tag):
            if self._open[position].tag == tag:
                self._close(position)
                return

    def handle_data(self, data):
        if not self._open[-1].hidden:
            self._pieces.append(data)

    def handle_comment(self, data):
        if not self._open[-1].hidden:
            self.comments.append(data)

    def layout(self, table: list[list[_Cell]]) -> Iterator[PlacedCell]:
        """Yield cells with their grid positions, placing each in the first unoccupied column of its row."""
        active_rowspans: list[tuple[int, int, int]] = []
        for row_no, row in enumerate(table, start=1):
            if not row:
                continue
            active_rowspans = sorted(
                (span for span in active_rowspans if span[2] >= row_no), reverse=True
            )
            pending_spans, column = active_rowspans.copy(), 1
            for cell in row:
                while pending_spans and pending_spans[-1][0] <= column:
                    column = max(column, pending_spans.pop()[1] + 1)
                last_row = min(row_no + cell.rowspan - 1, len(table))
                last_col = column + cell.colspan - 1
                text = _WHITE_SPACE.sub(
                    " ", "".join(self._pieces[cell.start : cell.end])
                ).strip(" ")
                yield PlacedCell(row_no, last_row, column, last_col, text)
                if last_row > row_no:
                    active_rowspans.append((column, last_col, last_row))
                column = last_col + 1

    def header(
        self, table: list[list[_Cell]]
    ) -> list[tuple[int, int, str | None, str | None]]:
        """Split the header into column ranges at cell boundaries, each with the text of both header rows."""
        cells = list(
            takewhile(lambda cell: cell.first_row <= HEADER_ROWS, self.layout(table))
        )
        boundaries = sorted(
            {col for cell in cells for col in (cell.first_col, cell.last_col + 1)}
        )
        segment_by_boundary = {col: index for index, col in enumerate(boundaries)}
        texts = {}
        for cell in cells:
            for segment in range(
                segment_by_boundary[cell.first_col],
                segment_by_boundary[cell.last_col + 1],
            ):
                for row_no in range(
                    cell.first_row, min(cell.last_row, HEADER_ROWS) + 1
                ):
                    texts.setdefault((row_no, segment), cell.text)
        return [
            (start, end - 1, texts.get((1, segment)), texts.get((2, segment)))
            for segment, (start, end) in enumerate(pairwise(boundaries))
        ]


def _parse_table(html: str, header_marker: str, comment_marker: str) -> dict | None:
    def has_header_marker(table: list) -> bool:
        return any(
            header_marker in f"{top or ''} {bottom or ''}"
            for _, _, top, bottom in page.header(table)
        )

    page = Page(html)
    table = next(filter(has_header_marker, page.tables), None)
    if in_comment := table is None:
        page = Page(
            next((text for text in page.comments if comment_marker in text), "")
        )
        if not page.tables:
            return None
        table = page.tables[0]
    cells = list(page.layout(table))
    if any(cell.last_col > _MAX_COLUMN_INDEX for cell in cells):
        raise OverflowError("The table has more columns than can be numbered.")
    return {
        "in_comment": in_comment,
        "header": page.header(table),
        "n_rows": max(len(table) - HEADER_ROWS, 0),
        "cells": [
            (
                max(cell.first_row - HEADER_ROWS, 1),
                cell.last_row - HEADER_ROWS,
                *cell[2:],
            )
            for cell in cells
            if cell.last_row > HEADER_ROWS
        ],
    }


def _chunk_pages(pages: pa.Array) -> Iterator[pa.Array]:
    """Yield pages in small chunks, since cells use far more memory as Python objects than in Arrow."""
    start, chunk_bytes = 0, 0
    for end, length in enumerate(pc.binary_length(pages).to_pylist(), start=1):
        chunk_bytes += length or 0
        if chunk_bytes >= _CHUNK_BYTES or end == len(pages):
            yield pages[start:end]
            start, chunk_bytes = end, 0


def html_table(html: Column, header_marker: str, comment_marker: str) -> Column:
    """Extract one table from an HTML page, or return null if none matches or parsing fails.

    Select the first visible table with ``header_marker`` in a header. Fall back to the first table in the
    first comment containing ``comment_marker``, since some sites comment out tables and render them with
    JavaScript. ``header`` holds column ranges with the text of both header rows. ``cells`` holds the cell
    ranges of the ``n_rows`` rows after the header; if two overlap, the first takes precedence.
    """
    table_type = StructType.fromDDL(_TABLE_SCHEMA)
    arrow_type = to_arrow_type(table_type)

    def read_page(page: str | None) -> dict | None:
        try:
            return _parse_table(page or "", header_marker, comment_marker)
        except Exception:
            # HTMLParser has no dedicated exception type, and one malformed page must not fail the job.
            return None

    def read_pages(pages: pa.Array) -> pa.Array:
        tables = [
            pa.array([read_page(page.as_py()) for page in chunk], arrow_type)
            for chunk in _chunk_pages(pages)
        ]
        return pa.chunked_array(tables, arrow_type).combine_chunks()

    # Mark the UDF non-deterministic so the optimizer does not duplicate the call and parse a page twice.
    return F.arrow_udf(read_pages, table_type).asNondeterministic()(html)


def flatten_headers(header: Column) -> Column:
    """Concatenate both levels of each header segment into a ``text`` field, skipping empty and ``nan`` values."""

    def flatten_segment(segment: Column) -> Column:
        parts = [
            F.when(~segment[level].isin("", "nan"), segment[level])
            for level in ("top", "low")
        ]
        return segment.withField("text", F.concat_ws(" ", *parts)).dropFields(
            "top", "low"
        )

    return F.transform(header, flatten_segment)


def find_header_position(headers: Column, text: str) -> Column:
    """Return the position of the first column whose flattened header contains ``text``, or null if none does."""
    return F.get(F.filter(headers, lambda segment: segment["text"].contains(text)), 0)[
        "first_col"
    ]
