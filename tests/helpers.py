"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from podiumcast.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULTS = {"league_id": 1, "season": "2000-01", "fetched_at": datetime(2001, 6, 1)}


def day(day_of_month: int, year: int = 2001) -> datetime:
    return datetime(year, 6, day_of_month)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table. league_id, season and fetched_at have defaults; other omitted columns are null."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([{**_DEFAULTS, **row} for row in rows], schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each input table as a single Parquet file and return the directory for use as a job's source."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def append_input_files(folder: Path, **tables: Iterable[dict]) -> str:
    """Append a part file to each input table's directory to simulate an incremental feed."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def input_rows(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``source``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples. Floats are compared last so rounding error does not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[table[column].to_pylist() for column in columns or table.column_names])
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_key = [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]
    return exact_key, float_key


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_rows(result: DataFrame | pa.Table | list, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    got = (
        sorted(result, key=_sort_key)
        if isinstance(result, list)
        else sorted_rows(result)
    )
    wanted = sorted(map(tuple, expected), key=_sort_key)
    for got_row, wanted_row in zip(got, wanted):
        assert len(got_row) == len(wanted_row) and all(
            map(_values_match, got_row, wanted_row)
        ), (got_row, wanted_row)
    assert len(got) == len(wanted), (len(got), len(wanted))


def assert_matches_sql(result: DataFrame, source: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query's output."""
    got = result.toArrow()
    wanted = run_sql(source, sql)
    assert got.column_names == wanted.column_names, (
        got.column_names,
        wanted.column_names,
    )
    assert got.schema.types == wanted.schema.types, (
        got.schema.types,
        wanted.schema.types,
    )
    assert_rows(got, sorted_rows(wanted))


def data_files(folder: Path) -> set[Path]:
    """Return a table's data files. Spark names each file uniquely, so a rewrite changes this set."""
    excluded_dirs = {"_update", "_replaced"}
    return {
        path
        for path in folder.rglob("part-*")
        if excluded_dirs.isdisjoint(path.relative_to(folder).parts)
    }
