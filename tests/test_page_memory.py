"""Tests for memory usage when parsing batches of synthetic pages."""

import tracemalloc
from unittest.mock import Mock

import pyarrow as pa
from pyspark.sql import functions as F

from podiumcast.functions.html_tables import html_table
from podiumcast.sources import ballot_pages


def test_parsing_does_not_hold_all_batch_cells_as_python_objects(spark, monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", Mock())
    html_table(F.col("html"), "Pts Won", "unused")
    read_pages = F.arrow_udf.call_args.args[0]
    pages = pa.array(
        [
            "<table><tr><th>Voting<tr><th>Pts Won"
            + f"<tr><td>{'long ' * 100}<td>two" * 50
        ]
        * 200
    )
    read_pages(pages[:1])

    tracemalloc.start()
    tables = read_pages(pages)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert tables.field("cells").value_lengths().to_pylist() == [100] * 200
    assert peak_bytes < pages.nbytes / 4
    assert len(read_pages(pages[:0])) == 0


def test_arrow_batch_bytes_are_bounded_regardless_of_partition_size(spark, monkeypatch):
    def get_batch_bytes(pages: pa.Array) -> pa.Array:
        return pa.repeat(pages.nbytes, len(pages))

    def html_table_with_batch_bytes(html, *markers):
        batch_bytes = F.arrow_udf(get_batch_bytes, "bigint")(html)
        return html_table(F.lit("<table><tr><th>Pts Won"), *markers).withField(
            "n_rows", batch_bytes
        )

    monkeypatch.setattr(ballot_pages, "html_table", html_table_with_batch_bytes)
    monkeypatch.setattr(ballot_pages, "use_all_cores", lambda df: df.coalesce(1))
    fetch_attempts_df = (
        spark.newSession()
        .range(600)
        .selectExpr(
            "id AS page_id",
            "id AS league_id",
            "'a' AS season",
            "200 AS http_status",
            "0 AS fetched_at",
            "repeat(string(id % 10), 100000) AS html",
        )
    )
    (max_batch_bytes,) = (
        ballot_pages.ballot_tables(fetch_attempts_df).agg(F.max("n_rows")).first()
    )
    assert max_batch_bytes < 16 * 1024 * 1024
