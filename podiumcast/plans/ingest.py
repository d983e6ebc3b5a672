"""Ingest, read and audit the downloaded season files."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.functions.seasons import (
    SEASON_FROM_FILE_NAME_SQL,
    season_partition_value,
    season_label,
)
from podiumcast.operators.selection import union_by_name
from podiumcast.scratch import materialize, output_folder
from podiumcast.sources.ballot_pages import fetch_succeeded
from podiumcast.sources.csv_folders import read_csv_folders, write_csv_folders
from podiumcast.sources.partitioned_table import PartitionedTable
from podiumcast.sources.season_files import (
    FILE_KEY,
    PLAYER_FILES,
    TEAM_FILES,
    FileKind,
    accepted_records,
    current_files,
    headers_in_use,
    is_csv_of,
    parse_files,
)
from podiumcast.sources.sinks import quarantine_rows
from podiumcast.sources.tables import Source, read_table

_FEEDS = [PLAYER_FILES.folder, TEAM_FILES.folder]
# End years of the first season, the latest played season and the latest season with ballots.
FIRST_YEAR = 1997
LAST_YEAR = 2025
LAST_BALLOT_YEAR = 2024


def _feed_season_partitions() -> dict[str, Column]:
    return {
        "feed": F.when(F.col("folder").isin(_FEEDS), F.col("folder")).otherwise(
            "other"
        ),
        "season_folder": season_partition_value(SEASON_FROM_FILE_NAME_SQL),
    }


def land_downloads(
    downloads: DataFrame, store_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert downloads into the raw store, quarantine failed ones, and return all stored files."""
    failed = downloads.filter(F.col("csv_text").isNull()).drop("csv_text").distinct()
    quarantine_rows(failed, quarantine_path, "downloads failed")
    files = downloads.filter(F.col("csv_text").isNotNull()).drop("fetch_error")
    table = PartitionedTable(
        downloads.sparkSession, store_path, files.schema, _feed_season_partitions
    )
    table.upsert(files, current_files)
    return table.read()


def land_season_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Land downloaded season files in the raw store, and list its files with sizes and checksums.

    The latest successful download of each file is kept, regardless of arrival order. The store is
    a Parquet table partitioned by feed and season, and holds the file contents unchanged.
    """
    output = output_folder(spark, output)
    downloads = read_table(spark, source, "season_files")
    stored_files = land_downloads(
        downloads, f"{output}/raw", f"{output}/failed_downloads"
    )
    return stored_files.select(
        *FILE_KEY,
        "file_id",
        F.octet_length("csv_text").cast("bigint").alias("n_bytes"),
        F.sha2("csv_text", 256).alias("sha256"),
    )


def _scan_files(
    spark: SparkSession,
    source: Source,
    output: str | None,
    files: str | None,
    kind: FileKind,
) -> DataFrame:
    if files is None:
        files = f"{output_folder(spark, output)}/files/{uuid.uuid4().hex}"
        downloads = read_table(spark, source, "season_files").filter(is_csv_of(kind))
        if not write_csv_folders(current_files(downloads), files):
            raise ValueError(f"No file in the folder {kind.folder} has a record.")
    parsed = materialize(
        parse_files(read_csv_folders(spark, files).filter(is_csv_of(kind)), kind)
    )
    headers_in_use(parsed, kind)
    return accepted_records(parsed, kind)


def scan_player_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Read folders of per-season player CSV files as one typed table, aligned by header name.

    ``files`` is the root of ``<league_id>/players/<season>.csv``. If omitted, the current downloads
    are first written in that layout to a new folder under ``output``.
    """
    return _scan_files(spark, source, output, files, PLAYER_FILES)


def scan_team_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Read folders of per-season team CSV files as one typed table. See ``scan_player_files``."""
    return _scan_files(spark, source, output, files, TEAM_FILES)


def _audit_files(downloads: DataFrame, kind: FileKind) -> DataFrame:
    files = current_files(downloads.filter(F.col("folder") == kind.folder)).select(
        *FILE_KEY,
        (F.col("csv_text") == "").alias("is_empty"),
        F.when(is_csv_of(kind), F.col("csv_text")).alias("csv_text"),
    )
    headers = F.col("headers_found")
    has_records = F.col("n_records") > 0
    outcome = (
        F.when(~is_csv_of(kind), "not_csv")
        .when(F.col("is_empty"), "zero_bytes")
        .when(~has_records, "no_records")
        .when(
            F.size(F.array_except(F.lit(list(kind.required)), headers)) > 0,
            "missing_required",
        )
        .otherwise("ok")
    )
    missing_metrics = F.array_join(
        F.array_except(F.lit(sorted(kind.wanted)), headers), ","
    )
    return (
        parse_files(files, kind)
        .groupBy(*FILE_KEY)
        .agg(
            F.max(F.when(F.col("record_no") == 0, outcome)).alias("outcome"),
            F.max("n_records").alias("n_records"),
            F.count("reject_reason").alias("n_rejected"),
            F.max(F.when(has_records, missing_metrics)).alias("missing_metrics"),
        )
    )


def season_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each current file's validation outcome, record counts and missing metrics."""
    downloads = read_table(spark, source, "season_files")
    return union_by_name(
        _audit_files(downloads, kind) for kind in (PLAYER_FILES, TEAM_FILES)
    )


def season_calendar(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    last_ballot_year: int = LAST_BALLOT_YEAR,
) -> DataFrame:
    """Return the expected seasons per feed for each league that has files.

    The arguments are season end years. They are passed in rather than derived from the current date
    so that runs are reproducible. Ballots lag behind because the latest season has not been voted on.
    """
    return (
        read_table(spark, source, "season_files")
        .select("league_id")
        .distinct()
        .withColumn("feed", F.explode(F.lit([*_FEEDS, "ballots"])))
        .withColumn(
            "last",
            F.when(F.col("feed") == "ballots", last_ballot_year).otherwise(last_year),
        )
        .filter(F.col("last") >= first_year)
        .withColumn("end_year", F.explode(F.sequence(F.lit(first_year), "last")))
        .select(
            "league_id",
            "feed",
            season_label(F.col("end_year")).alias("season"),
            "end_year",
        )
    )


def missing_season_downloads(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    last_ballot_year: int = LAST_BALLOT_YEAR,
) -> DataFrame:
    """Return the expected seasons with no successful download, and their failed attempt counts."""
    files = (
        read_table(spark, source, "season_files")
        .filter(F.col("folder").isin(_FEEDS))
        .select(
            "league_id",
            F.col("folder").alias("feed"),
            F.expr(SEASON_FROM_FILE_NAME_SQL).alias("season"),
            F.col("file_id").alias("attempt"),
            F.col("csv_text").isNotNull().alias("succeeded"),
        )
    )
    pages = read_table(spark, source, "ballot_pages").select(
        "league_id", F.lit("ballots"), "season", "page_id", fetch_succeeded()
    )
    join_keys = ["league_id", "feed", "season"]
    attempts = (
        files.union(pages)
        .groupBy(*join_keys)
        .agg(
            F.bool_or("succeeded").alias("succeeded"),
            F.count_distinct("attempt").alias("n_failed"),
        )
    )
    calendar = season_calendar(
        spark,
        source,
        first_year=first_year,
        last_year=last_year,
        last_ballot_year=last_ballot_year,
    )
    return (
        calendar.join(attempts, join_keys, "left")
        .fillna({"succeeded": False, "n_failed": 0})
        .filter(~F.col("succeeded"))
        .drop("succeeded")
    )
