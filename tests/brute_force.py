"""Brute-force reference implementations of the CSV and HTML jobs that cannot be expressed in SQL."""

import csv
import html
import io
import math
import re
import statistics
from collections import defaultdict
from decimal import Decimal, InvalidOperation

from podiumcast.sources.season_files import PLAYER_FILES, FileKind
from tests.helpers import input_rows


def to_tuples(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def _parse_number(text: str | None) -> Decimal | None:
    try:
        number = Decimal(text or "")
    except InvalidOperation:
        return None
    return (
        number
        if number.is_finite() and math.isfinite(number) and "_" not in text
        else None
    )


def _parse_value(column: str, text: str | None):
    number = _parse_number(text)
    if column == "player_name":
        return text or None
    if column.endswith("_id"):
        return (
            int(number)
            if number is not None and number == int(number) and abs(number) < 2**63
            else None
        )
    return None if number is None else float(number)


def split_csv(text: str) -> list[list[str]]:
    return [
        row
        for row in csv.reader(
            io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        )
        if row
    ]


def current_files(source: str) -> list[dict]:
    downloads = sorted(
        input_rows(source, "season_files"),
        key=lambda row: (row["fetched_at"], row["file_id"]),
    )
    succeeded = [row for row in downloads if row["csv_text"] is not None]
    return list(
        {
            (row["league_id"], row["folder"], row["file_name"]): row
            for row in succeeded
        }.values()
    )


def file_records(file: dict, kind: FileKind) -> list[dict]:
    header, *rows = split_csv(file["csv_text"]) or [[]]
    valid_records = []
    for record_no, fields in enumerate(rows, start=1):
        padded = fields + [None] * len(header)
        record = {
            column: _parse_value(
                column, padded[header.index(name)] if name in header else None
            )
            for name, column in kind.headers.items()
        }
        if len(fields) <= len(header) and record[kind.id_column] is not None:
            valid_records.append(
                {
                    **file,
                    "season": file["file_name"][:-4],
                    "record_no": record_no,
                    **record,
                }
            )
    return valid_records


def records(source: str, kind: FileKind) -> list[dict]:
    files = [file for file in current_files(source) if file["folder"] == kind.folder]
    return [
        row
        for file in files
        if file["file_name"].endswith(".csv")
        for row in file_records(file, kind)
    ]


def filled_records(source: str) -> list[dict]:
    rows = records(source, PLAYER_FILES)
    for metric in PLAYER_FILES.metrics:
        non_null_values = [row[metric] for row in rows if row[metric] is not None]
        median = statistics.median(non_null_values) if non_null_values else None
        rows = [
            {**row, metric: median if row[metric] is None else row[metric]}
            for row in rows
        ]
    return rows


def cleaned_records(source: str) -> list[dict]:
    rows = filled_records(source)
    for metric in PLAYER_FILES.metrics:
        if rows[0][metric] is not None:
            values = [row[metric] for row in rows]
            mean, stddev = statistics.mean(values), statistics.pstdev(values)
            rows = [
                {**row, metric: (row[metric] - mean) / (stddev or 1)} for row in rows
            ]
    return rows


def _parse_span(name: str, attributes: str) -> int:
    return int((re.findall(rf'(?i){name}="(\d+)"', attributes) or [1])[0])


def _parse_grid(table: str) -> list[list[str]]:
    grid, rowspan_cells = [], {}
    for row_no, row in enumerate(re.split(r"(?i)<tr\b[^>]*>", table)[1:]):
        cells = []
        for attributes, content in re.findall(
            r"(?is)<t[dh]\b([^>]*)>(.*?)(?=</?t[dhr]\b|\Z)", row
        ):
            while (row_no, len(cells)) in rowspan_cells:
                cells.append(rowspan_cells[row_no, len(cells)])
            text = re.sub(
                r"[ \t\r\n\f]+", " ", html.unescape(re.sub("<[^>]*>", "", content))
            ).strip(" ")
            for row_offset in range(1, _parse_span("rowspan", attributes)):
                rowspan_cells[row_no + row_offset, len(cells)] = text
            cells += [text] * _parse_span("colspan", attributes)
        while (row_no, len(cells)) in rowspan_cells:
            cells.append(rowspan_cells[row_no, len(cells)])
        grid.append(cells)
    return grid


def _parse_tables(markup: str) -> list[dict]:
    """Parse a page's HTML tables. The regexes only support the markup used in the sample pages."""
    visible_markup = re.sub(
        r"(?is)<(table|span|tr)\b[^>]*display: ?none[^>]*>.*?</\1>", "", markup
    )
    tables = []
    for grid in map(
        _parse_grid, re.findall(r"(?is)<table\b.*?(?:</table>|\Z)", visible_markup)
    ):
        headers = [
            " ".join(
                row[column]
                for row in grid[:2]
                if row[column:] and row[column] not in ("", "nan")
            )
            for column in range(max(map(len, grid[:2]), default=0))
        ]
        tables.append({"headers": headers, "body": grid[2:]})
    return tables


def ballot_tables(source: str) -> list[dict]:
    """Return the latest successfully fetched page for each race, with its ballot table if present."""
    attempts = sorted(
        input_rows(source, "ballot_pages"),
        key=lambda row: (row["fetched_at"], row["page_id"]),
    )
    fetched = [
        row
        for row in attempts
        if (row["http_status"] or 400) < 400 and row["html"] is not None
    ]
    pages = []
    for page in {(row["league_id"], row["season"]): row for row in fetched}.values():
        parts = re.split(r"(?s)<!--(.*?)(?:-->|\Z)", page["html"])
        visible = [
            table
            for table in _parse_tables("".join(parts[::2]))
            if "Pts Won" in "|".join(table["headers"])
        ]
        commented = [
            table
            for text in parts[1::2]
            if 'table id="mvp"' in text
            for table in _parse_tables(text)
        ]
        table = [*visible, *commented, {"headers": [], "body": None}][0]
        positions = {
            name: next(
                (
                    col_no
                    for col_no, header in enumerate(table["headers"], 1)
                    if text in header
                ),
                None,
            )
            for name, text in [
                ("player_col", "Player"),
                ("points_col", "Pts Won"),
                ("first_col", "First"),
            ]
        }
        pages.append({**page, **table, **positions, "in_comment": not visible})
    return pages


def name_ids(source: str) -> dict[tuple, int]:
    directory = sorted(
        input_rows(source, "player_directory"), key=lambda row: row["entry_id"]
    )
    return {
        (row["league_id"], row["full_name"]): row["player_id"]
        for row in directory
        if row["full_name"]
    }


def ballot_rows(source: str) -> list[dict]:
    player_ids, rows = name_ids(source), []
    for page in ballot_tables(source):
        if page["player_col"] and page["points_col"]:
            for row_no, cells in enumerate(page["body"], start=1):
                cell = dict(enumerate(cells, start=1)).get
                name = cell(page["player_col"])
                points = cell(page["points_col"])
                first = cell(page["first_col"])
                rows.append(
                    {
                        **page,
                        "row_no": row_no,
                        "printed_name": name,
                        "points_text": points,
                        "first_text": first,
                        "player_id": player_ids.get((page["league_id"], name)),
                        "vote_points": int(
                            _parse_number((points or "").replace(",", "")) or 0
                        ),
                        "vote_first": int(
                            _parse_number((first or "").replace(",", "")) or 0
                        ),
                    }
                )
    return rows


def votes(source: str) -> list[dict]:
    return [row for row in ballot_rows(source) if row["player_id"] is not None]


def first_per_key(rows: list[dict], id_column: str = "player_id") -> dict[tuple, dict]:
    return {
        (row["league_id"], row["season"], row[id_column]): row for row in reversed(rows)
    }


def group_by_race(rows) -> dict[tuple, list[dict]]:
    races = defaultdict(list)
    for row in rows:
        races[row["league_id"], row["season"]].append(row)
    return races


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]
