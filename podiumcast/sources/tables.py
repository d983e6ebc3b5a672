"""Schemas, locations and readers for the input tables.

Inputs are normally Parquet. A table with an explicit location may also be CSV with a header, and
``season_files`` may be a directory tree of raw CSV files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podiumcast import filesystem
from podiumcast.sources.csv_folders import has_season_files, read_csv_folders
from podiumcast.sources.sinks import read_stored

# A directory containing ``<table>.parquet`` for each table, or a mapping from table name to location.
Source = str | Mapping[str, str]

SCHEMAS = {
    "player_seasons": """
        player_id bigint, league_id bigint, season string, player_name string, team_id bigint,
        team_abbreviation string, age double, gp double, mins double, pts double, reb double,
        ast double, stl double, blk double, tov double, fg_pct double, fg3_pct double,
        ft_pct double, ts_pct double, usg_pct double, fetched_at timestamp_ntz""",
    "team_seasons": """
        team_id bigint, league_id bigint, season string, team_name string, gp double, w double,
        l double, w_pct double, off_rating double, def_rating double, net_rating double,
        fetched_at timestamp_ntz""",
    "award_votes": """
        player_id bigint, league_id bigint, season string, vote_points bigint, vote_first bigint,
        fetched_at timestamp_ntz""",
    "manual_podium": "league_id bigint, season string, player_id bigint, mvp_class int",
    "player_directory": """
        entry_id bigint, league_id bigint, player_id bigint, full_name string, first_name string,
        last_name string, is_active boolean""",
    "season_files": """
        file_id bigint, league_id bigint, folder string, file_name string, csv_text string,
        fetch_error string, fetched_at timestamp_ntz""",
    "ballot_pages": """
        page_id bigint, league_id bigint, season string, page_url string, http_status int,
        html string, fetched_at timestamp_ntz""",
    "board_requests": """
        request_id bigint, league_id bigint, season string, top_n int, requested_at timestamp_ntz""",
    "class_maps": "map_name string, json_text string",
}
# Defaults for columns missing from a CSV input, such as single-league data without download times.
_CSV_DEFAULTS = {"league_id": 0, "file_id": 0, "fetched_at": "1970-01-01"}


def locate_tables(source: Source) -> Mapping[str, str]:
    """Map each input table name to its location."""
    return (
        source
        if isinstance(source, Mapping)
        else {name: f"{source}/{name}.parquet" for name in SCHEMAS}
    )


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    location = locate_tables(source).get(name)
    return location is not None and filesystem.exists(spark, location)


def table_path(spark: SparkSession, source: Source, name: str) -> str:
    """Return the path of an input table. Raise if it does not exist."""
    location = locate_tables(source).get(name, "no location was given")
    if not has_table(spark, source, name):
        raise FileNotFoundError(f"The input table {name} is missing: {location}")
    return str(location)


def _read_csv_input(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """Read a CSV table or season file tree, applying column defaults. Return None for other inputs."""
    if path.endswith(".parquet"):
        return None
    schema = StructType.fromDDL(SCHEMAS[name])
    if name == "season_files" and has_season_files(spark, path):
        df = read_csv_folders(spark, path)
    elif filesystem.has_csv_files(spark, path):
        df = read_stored(spark, path, schema)
    else:
        return None
    column_exprs = {column: F.lit(value) for column, value in _CSV_DEFAULTS.items()}
    column_exprs.update({column: F.col(column) for column in df.columns})
    fields = [field for field in schema if field.name in column_exprs]
    return df.select(
        *[
            column_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in fields
        ]
    )


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema. Missing columns without a CSV default are null."""
    path = table_path(spark, source, name)
    if (df := _read_csv_input(spark, path, name)) is not None:
        return df.to(StructType.fromDDL(SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_as_delivered(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared types, omitting missing columns without a CSV default."""
    path = table_path(spark, source, name)
    if (df := _read_csv_input(spark, path, name)) is not None:
        return df
    stored_columns = spark.read.parquet(path, mergeSchema=True).columns
    table = read_table(spark, source, name)
    return table.select(
        *[column for column in table.columns if column in stored_columns]
    )


def input_fingerprint(spark: SparkSession, source: Source, *names: str) -> str:
    """Return a fingerprint that changes when any of the named tables changes."""
    paths = [table_path(spark, source, name) for name in names]
    return "; ".join(filesystem.compute_fingerprint(spark, path) for path in paths)
