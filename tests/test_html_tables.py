"""Tests for HTML table parsing. All pages, including the malformed ones, are synthetic."""

import tracemalloc
from itertools import product

import pytest
from pyspark.sql import functions as F

from podiumcast.functions.html_tables import Page, flatten_headers, html_table
from podiumcast.plans import ballots, steps
from tests.helpers import sorted_rows, write_tables
from tests.odd_rows import ballot, page

HIDDEN = 'style="color: red; DISPLAY : none"'

VISIBLE_TABLES = {
    "unclosed and upper-case tags": (
        "<TABLE><TR><TH>a<TD>b<tr><td>c",
        [[["a", "b"], ["c"]]],
    ),
    "cells without a row tag": ("<table><td>a<td>b</table>", [[["a", "b"]]]),
    "text is flattened": (
        "<table><tr><td> <b>A</b>\n&amp;<br>\t&#x42;&nbsp;</td> stray <td></table> after",
        [[["A & B\N{NO-BREAK SPACE}", ""]]],
    ),
    "spans repeat a cell": (
        '<table><tr><td rowspan="2" colspan="2">a<td>b<td rowspan="9">c<tr><td>d<tr><td>e</table>',
        [[["a", "a", "b", "c"], ["a", "a", "d", "c"], ["e", None, None, "c"]]],
    ),
    "senseless spans count as one": (
        '<table><tr><td colspan="0">a<td colspan="x">b<td colspan>c<td rowspan="-2">d<tr></table>',
        [[["a", "b", "c", "d"], []]],
    ),
    "hidden elements do not exist": (
        f"<table><tr {HIDDEN}><td>x<tr><td {HIDDEN}>x<td>a<span {HIDDEN}><span>x</span>x</span>b</table>",
        [[["ab"]]],
    ),
    "an unclosed hidden element ends with its cell": (
        f"<table><tr><td>a<i {HIDDEN}>x<td><img {HIDDEN}>b</table>",
        [[["a", "b"]]],
    ),
    "hidden tables and wrappers": (
        f"<table {HIDDEN}><tr><td>x</table><div {HIDDEN}><div></div><table><tr><td>x</table></div>",
        [],
    ),
    "a table ends an unclosed hidden paragraph": (
        f"<p {HIDDEN}>x<table><tr><td>a</table>",
        [[["a"]]],
    ),
    "a nested table keeps its own rows": (
        "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>",
        [[["abc", "d"]], [["b"]]],
    ),
    "stray end tags end nothing": (
        "<div><table><tr><td>a</div></b>b<td>c</table></div>",
        [[["ab", "c"]]],
    ),
    "captions and scripts hold no rows": (
        "<script>'<table><tr><td>x'</script><table><caption>x<thead><tr><td>a<tbody><tr><td>b</table>",
        [[["a"], ["b"]]],
    ),
}


def _grid(page: Page, table: list) -> list[list]:
    rows = [{} for _ in table]
    for cell in page.layout(table):
        for row, column in product(
            range(cell.first_row - 1, cell.last_row),
            range(cell.first_col - 1, cell.last_col),
        ):
            rows[row].setdefault(column, cell.text)
    return [
        [row.get(column) for column in range(max(row, default=-1) + 1)] for row in rows
    ]


@pytest.mark.parametrize("case", VISIBLE_TABLES)
def test_parses_visible_tables(case):
    html, expected_grids = VISIBLE_TABLES[case]
    page = Page(html)
    assert [_grid(page, table) for table in page.tables] == expected_grids


def _get_flattened_headers(spark, pages: list[str | None]) -> dict:
    pages_df = spark.createDataFrame([(html,) for html in pages], "html string")
    parsed_df = pages_df.withColumn(
        "table", html_table(F.col("html"), "Pts Won", "marker")
    )
    return dict(
        map(
            tuple,
            parsed_df.select(
                "html", flatten_headers(F.col("table.header"))["text"]
            ).collect(),
        )
    )


def test_parses_only_first_table_of_first_marked_comment(spark):
    cases = {
        "<!-- <table><td>x --><!-- marker <table><td>a</table><table><td>x --><!-- marker <table> -->": [
            "a"
        ],
        "<!-- marker --><!-- marker <table><td>x -->": None,
        "<![unreadable <<< &#99999999999; <td": None,
        None: None,
    }
    assert _get_flattened_headers(spark, list(cases)) == cases


def test_flatten_headers_joins_two_levels_and_skips_empty_parts(spark):
    cases = {
        "<table><td>Voting<td>nan<td><td>Alone<tr><td>Pts Won<td>Player<td><tr><td>1": [
            "Voting Pts Won",
            "Player",
            "",
            "Alone",
        ],
        "<table><td colspan=2>Pts<tr><td>Won<td>Max": ["Pts Won", "Pts Max"],
        "<!-- marker <table><td>Only -->": ["Only"],
        "<!-- marker <table> -->": [],
    }
    assert _get_flattened_headers(spark, list(cases)) == cases


# Expanding the spans in this table would produce 10 billion cells.
OVERSIZED_SPAN_TABLE = (
    "<table><tr>"
    + "<td colspan=100000 rowspan=1000>x" * 100
    + "<tr>" * 1000
    + "</table>"
)


def test_spans_are_not_expanded_in_memory():
    tracemalloc.start()
    oversized_page = Page(OVERSIZED_SPAN_TABLE)
    sizes = [
        (len(oversized_page.header(table)), len(list(oversized_page.layout(table))))
        for table in oversized_page.tables
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [(100, 100)] and peak_bytes < 1_000_000


def test_finds_ballot_after_oversized_table_or_wide_colspan(spark, tmp_path):
    wide_span_html = "<table><tr><tr><th colspan=1500><th>Player<th>Pts Won<tr><td colspan=1500>x<td>Bo<td>7</table>"
    source = write_tables(
        tmp_path,
        ballot_pages=[
            page(1, OVERSIZED_SPAN_TABLE + ballot(("Ann", 1, 10))),
            page(2, wide_span_html, league_id=2),
        ],
    )
    assert sorted_rows(
        steps.ballot_texts(spark, source), "printed_name", "vote_points"
    ) == [("Ann", "10"), ("Bo", "7")]
    assert sorted_rows(
        ballots.ballot_page_outcomes(spark, source), "player_col", "points_col"
    ) == [(1, 3), (1501, 1502)]
