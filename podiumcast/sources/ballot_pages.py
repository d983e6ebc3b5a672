"""Extract ballot tables from stored awards pages."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.columns import RACE_KEY, VOTE_COUNTS
from podiumcast.functions.html_tables import (
    flatten_headers,
    find_header_position,
    html_table,
)
from podiumcast.functions.numbers import int_or_zero
from podiumcast.operators.versions import keep_latest_per_key
from podiumcast.sizing import limit_arrow_batch_size, use_all_cores

# Text to match on the awards pages: the ballot's column headers and the start of a commented-out ballot.
PLAYER_HEADER = "Player"
POINTS_HEADER = "Pts Won"
FIRST_HEADER = "First"
COMMENT_MARKER = 'table id="mvp"'

_READ_COLUMNS = {
    "player_col": "printed_name",
    "points_col": "vote_points",
    "first_col": "vote_first",
}
_PAGE_VERSION = ["page_id", "fetched_at"]


def fetch_succeeded() -> Column:
    return F.coalesce(
        (F.col("http_status") < 400) & F.col("html").isNotNull(), F.lit(False)
    )


def current_pages(attempts: DataFrame) -> DataFrame:
    """Return the latest successfully fetched page per race; ``page_id`` and ``html`` are null if there is none."""
    flagged = attempts.withColumn("succeeded", fetch_succeeded())
    return keep_latest_per_key(
        flagged, RACE_KEY, "succeeded", "fetched_at", "page_id"
    ).select(
        *RACE_KEY,
        "fetched_at",
        *[
            F.when(F.col("succeeded"), F.col(name)).alias(name)
            for name in ("page_id", "html")
        ],
    )


def ballot_tables(attempts: DataFrame) -> DataFrame:
    """Return one row per race, with the ballot table from its current page and the extraction ``outcome``.

    The ballot is the first visible table with a points header, falling back to the table in the marked
    HTML comment. ``headers`` holds its flattened headers, and ``cells`` covers its ``n_rows`` data rows.
    """
    limit_arrow_batch_size(attempts.sparkSession)
    pages = use_all_cores(current_pages(attempts))
    tables = pages.withColumn(
        "table", html_table(F.col("html"), POINTS_HEADER, COMMENT_MARKER)
    ).select(
        *RACE_KEY,
        "page_id",
        "fetched_at",
        "table.in_comment",
        flatten_headers(F.col("table.header")).alias("headers"),
        "table.n_rows",
        "table.cells",
    )
    outcome = (
        F.when(F.col("page_id").isNull(), "fetch_failed")
        .when(F.col("cells").isNull(), "no_table")
        .when(
            F.col("player_col").isNull() | F.col("points_col").isNull(),
            "missing_columns",
        )
        .otherwise("ok")
    )
    return resolve_columns(tables).withColumn("outcome", outcome)


def resolve_columns(tables: DataFrame) -> DataFrame:
    """Add the positions of the name, points and first-place columns in ``headers``."""
    expected_headers = {
        "player_col": PLAYER_HEADER,
        "points_col": POINTS_HEADER,
        "first_col": FIRST_HEADER,
    }
    return tables.withColumns(
        {
            name: find_header_position(F.col("headers"), text)
            for name, text in expected_headers.items()
        }
    )


def table_rows(tables: DataFrame, *kept: str) -> DataFrame:
    """Explode each table into rows with the race key, the ``kept`` columns, a 1-based ``row_no`` and ``cells``.

    ``cells`` holds every cell that spans the row, in document order. Grouping the cells triggers a
    shuffle, so a long ballot is distributed across tasks downstream.
    """
    # Append a zero-width placeholder cell spanning all rows, so that rows with no cells are preserved.
    bounds = {
        "first_row": F.lit(1),
        "last_row": F.col("n_rows"),
        "first_col": F.lit(1),
        "last_col": F.lit(0),
    }
    blank = F.struct(
        *[value.alias(name) for name, value in bounds.items()], F.lit("").alias("text")
    )
    cells = tables.filter(F.col("n_rows") > 0).select(
        *RACE_KEY, *kept, F.posexplode(F.array_append("cells", blank))
    )
    row_no = F.explode(F.sequence("col.first_row", "col.last_row"))
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("pos", "col.first_col", "col.last_col", "col.text"))
    )
    return (
        cells.withColumn("row_no", row_no)
        .groupBy(*RACE_KEY, "row_no", *kept)
        .agg(sorted_cells.alias("cells"))
    )


def _spans_column(cell: Column, col_no: Column) -> Column:
    return col_no.between(cell["first_col"], cell["last_col"])


def cell_text(col_no: Column) -> Column:
    """Return the text at position ``col_no`` in a row from :func:`table_rows`, or null if there is no cell."""
    return F.get(F.filter("cells", lambda cell: _spans_column(cell, col_no)), 0)["text"]


def header_columns(tables: DataFrame, *kept: str) -> DataFrame:
    """Explode ``headers`` to one row per column: the ``kept`` columns, a 1-based ``col_no`` and ``header_text``."""
    header_spans = tables.select(*kept, F.inline("headers"))
    col_no = F.explode(F.sequence("first_col", "last_col")).alias("col_no")
    return header_spans.select(*kept, col_no, F.col("text").alias("header_text"))


def prune_unused_cells(tables: DataFrame) -> DataFrame:
    """Keep only the ``cells`` that span the name, points or first-place column."""
    pruned = F.filter(
        "cells",
        lambda cell: reduce(
            or_, [_spans_column(cell, F.col(name)) for name in _READ_COLUMNS]
        ),
    )
    return tables.withColumn("cells", pruned).drop("headers")


def raw_ballot_rows(tables: DataFrame) -> DataFrame:
    """Extract the raw name, points and first-place text from each row of the valid ballots."""
    valid_tables = prune_unused_cells(tables.filter(F.col("outcome") == "ok"))
    texts = [
        cell_text(F.col(column)).alias(name) for column, name in _READ_COLUMNS.items()
    ]
    return table_rows(valid_tables, *_PAGE_VERSION, *_READ_COLUMNS).select(
        *RACE_KEY, "row_no", *_PAGE_VERSION, *texts
    )


def ballot_rows(tables: DataFrame) -> DataFrame:
    """Return each ballot row's printed name and vote counts. Each cell is parsed independently."""
    return raw_ballot_rows(tables).withColumns(
        {name: int_or_zero(name) for name in VOTE_COUNTS}
    )
