"""Parse per-season CSV files with varying columns into typed records."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.columns import RACE_KEY
from podiumcast.functions.csv_text import csv_fields, split_csv_records
from podiumcast.functions.numbers import parse_double, parse_id
from podiumcast.functions.seasons import CSV_SUFFIX, SEASON_FROM_FILE_NAME_SQL
from podiumcast.operators.versions import keep_latest_per_key
from podiumcast.sizing import rebalance

log = logging.getLogger(__name__)

FILE_KEY = ["league_id", "folder", "file_name"]
RECORDS_PER_CHUNK = 5_000


@dataclass(frozen=True)
class FileKind:
    """Column spec for one folder's files; both mappings are from CSV header to column name."""

    folder: str
    id_column: str
    required: Mapping[str, str]
    wanted: Mapping[str, str]

    @property
    def headers(self) -> dict[str, str]:
        return {**self.required, **self.wanted}

    @property
    def metrics(self) -> list[str]:
        return list(self.wanted.values())

    def parse(self, column: str) -> Column:
        """Parse a raw string column into its target type."""
        if column in self.metrics:
            return parse_double(column)
        return (
            parse_id(column) if column.endswith("_id") else F.nullif(column, F.lit(""))
        )


# Header-to-column mappings for the statistics feed.
PLAYER_FILES = FileKind(
    folder="players",
    id_column="player_id",
    required={
        "PLAYER_ID": "player_id",
        "PLAYER_NAME": "player_name",
        "TEAM_ID": "team_id",
    },
    wanted={
        "PTS": "pts",
        "REB": "reb",
        "AST": "ast",
        "STL": "stl",
        "BLK": "blk",
        "FG_PCT": "fg_pct",
        "FG3_PCT": "fg3_pct",
        "FT_PCT": "ft_pct",
        "MIN": "mins",
        "GP": "gp",
        "PER": "per_rating",
        "TS_PCT": "ts_pct",
        "USG_PCT": "usg_pct",
        "WS": "ws",
        "WS_PER_48": "ws_per_48",
        "BPM": "bpm",
        "VORP": "vorp",
    },
)
TEAM_FILES = FileKind(
    folder="teams",
    id_column="team_id",
    required={"TEAM_ID": "team_id"},
    wanted={
        "W": "w",
        "W_PCT": "w_pct",
        "NET_RATING": "net_rating",
        "OFF_RATING": "off_rating",
        "DEF_RATING": "def_rating",
    },
)


def current_files(downloads: DataFrame) -> DataFrame:
    """Return the latest successful download of each file, breaking ties by highest ``file_id``."""
    successful_downloads = downloads.filter(F.col("csv_text").isNotNull())
    return keep_latest_per_key(successful_downloads, FILE_KEY, "fetched_at", "file_id")


def is_csv_of(kind: FileKind) -> Column:
    return (F.col("folder") == kind.folder) & F.col("file_name").endswith(CSV_SUFFIX)


def _chunk_records(files: DataFrame, kind: FileKind) -> DataFrame:
    """Parse each file's header and chunk its records so large files can be processed in parallel."""
    known_headers = F.lit(list(kind.headers))
    header = F.col("header")
    n_records = F.greatest(F.size("records") - 1, F.lit(0))
    chunks = F.transform(
        F.sequence(F.lit(0), n_records, F.lit(RECORDS_PER_CHUNK)),
        lambda start: F.slice("records", start + 1, RECORDS_PER_CHUNK),
    )
    return (
        files.withColumn("records", split_csv_records(F.col("csv_text")))
        .withColumn("header", csv_fields(F.get("records", 0)))
        .withColumns(
            {
                "season": F.expr(SEASON_FROM_FILE_NAME_SQL),
                "n_records": n_records.cast("bigint"),
                "width": F.size(header),
                "headers_found": F.array_intersect(known_headers, header),
                "positions": F.transform(
                    known_headers,
                    lambda name: F.array_position(header, name).cast("int") - 1,
                ),
                "chunks": chunks,
            }
        )
        .drop("csv_text", "records", "header")
        .select("*", F.posexplode_outer("chunks").alias("chunk_no", "records"))
        .drop("chunks")
    )


def parse_files(files: DataFrame, kind: FileKind) -> DataFrame:
    """Parse each file's ``csv_text`` into typed records, mapping fields to columns by header name.

    Each file also produces a metadata row with ``record_no`` 0 that holds ``n_records`` and
    ``headers_found``. Invalid records get a ``reject_reason`` and retain their ``record_text``.
    The other columns of ``files`` are passed through.
    """
    passthrough_columns = files.drop("csv_text").columns
    data_columns = list(kind.headers.values())
    typed_records = (
        rebalance(_chunk_records(files, kind))
        .select("*", F.posexplode_outer("records").alias("offset", "record_text"))
        .withColumn(
            "record_no",
            F.col("chunk_no") * RECORDS_PER_CHUNK + F.coalesce("offset", F.lit(0)),
        )
        .withColumn("fields", csv_fields(F.col("record_text")))
        .withColumns(
            {
                name: F.expr(f"get(fields, positions[{i}])")
                for i, name in enumerate(data_columns)
            }
        )
        .withColumns({name: kind.parse(name) for name in data_columns})
    )

    is_metadata_row = F.col("record_no") == 0
    reject_reason = (
        F.when(is_metadata_row, F.lit(None))
        .when(F.size("fields") > F.col("width"), "too_many_fields")
        .when(F.col(kind.id_column).isNull(), f"bad_{kind.id_column}")
    )
    return typed_records.select(
        *passthrough_columns,
        "season",
        "record_no",
        *data_columns,
        reject_reason.alias("reject_reason"),
        F.when(reject_reason.isNotNull(), F.col("record_text")).alias("record_text"),
        F.when(is_metadata_row, F.col("n_records")).alias("n_records"),
        F.when(is_metadata_row, F.col("headers_found")).alias("headers_found"),
    )


def accepted_records(parsed: DataFrame, kind: FileKind) -> DataFrame:
    is_valid = (F.col("record_no") > 0) & F.col("reject_reason").isNull()
    return parsed.filter(is_valid).select(
        *RACE_KEY, "record_no", *kind.headers.values()
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    rejected = parsed.filter(F.col("reject_reason").isNotNull())
    return rejected.select(
        *FILE_KEY, "file_id", "record_no", "reject_reason", "record_text"
    )


def headers_in_use(parsed: DataFrame, kind: FileKind) -> list[str]:
    """Return the known headers found in any file with records. Raise if no file has records."""
    has_records = F.col("n_records") > 0
    summary = (
        parsed.filter(F.col("record_no") == 0)
        .agg(
            F.count_if(has_records).alias("usable"),
            F.count_if(~has_records & F.col("headers_found").isNotNull()).alias(
                "header_only"
            ),
            *[
                F.bool_or(
                    has_records & F.array_contains("headers_found", header)
                ).alias(header)
                for header in kind.headers
            ],
        )
        .first()
    )
    if n_skipped := summary["header_only"]:
        log.warning(
            "Skipped %d header-only files in %s; the file audit lists them",
            n_skipped,
            kind.folder,
        )
    if not summary["usable"]:
        raise ValueError(f"No file in the folder {kind.folder} has a record.")
    return [header for header in kind.headers if summary[header]]
