"""Read and write season CSV files on shared storage: ``<root>/<league_id>/<folder>/<season>.csv``."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast import filesystem
from podiumcast.operators.joins import lookup_join
from podiumcast.sources.season_files import FILE_KEY
from podiumcast.sources.sinks import write_parquet

# Escaping can triple a name's length, and file systems allow 255 bytes. Longer names are hashed.
_MAX_NAME_BYTES = 80
_LONG_NAMES_PATH = "_long_names/table"


def _escape_path_segment(name: str) -> str:
    """Percent-encode a name to prevent path traversal and stop Spark from treating it as a hidden file."""
    escaped = quote(name, safe="")
    return (
        f"%{ord(escaped[0]):02X}{escaped[1:]}"
        if escaped.startswith((".", "_"))
        else escaped
    )


def write_csv_folders(files: DataFrame, root: str) -> int:
    """Write each row's ``csv_text`` to its own file, and return the number of files.

    Spark's writers generate their own file names, but these files must be named after the season,
    so the tasks write them directly. Each file is written to a temporary path and renamed once
    complete, and task retries are idempotent. Names that are too long are stored in a lookup table
    alongside the files.
    """
    too_long = F.octet_length("file_name") > _MAX_NAME_BYTES
    stored_name = F.when(
        too_long, F.concat(F.sha2("file_name", 384), F.lit(".csv"))
    ).otherwise(F.col("file_name"))
    long_names = files.filter(too_long).select(
        stored_name.alias("file_name"), F.col("file_name").alias("long_name")
    )
    write_parquet(long_names.distinct(), f"{root}/{_LONG_NAMES_PATH}")
    root_uri = filesystem.qualify_path(files.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for row in batch.to_pylist():
                folder = f"{base_path}/{row['league_id']}/{_escape_path_segment(row['folder'])}"
                fs.create_dir(folder)
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(row["csv_text"].encode())
                fs.move(temp_path, f"{folder}/{_escape_path_segment(row['file_name'])}")
            yield pa.record_batch({"written": [batch.num_rows]})

    output_files = files.withColumn("file_name", stored_name).select(
        *FILE_KEY, "csv_text"
    )
    file_counts = output_files.mapInArrow(write_partition, "written bigint")
    return file_counts.agg(F.sum("written")).first()[0] or 0


def has_season_files(spark: SparkSession, root: str) -> bool:
    return any(
        filesystem.has_csv_files(spark, root, pattern)
        for pattern in ("*/*.csv", "*/*/*.csv")
    )


def read_csv_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per non-empty ``.csv`` file under ``root``, with its contents and modification time.

    A single-league layout may omit the league directory, in which case ``league_id`` defaults to 0.
    """
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"There are no season files at {root}.")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*csv"
    )

    def decode_path_segment(position: int) -> Column:
        segment = F.element_at(F.split("path", "/"), position)
        return F.coalesce(
            F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B"))), segment
        )

    files = reader.load(str(root)).select(
        F.coalesce(decode_path_segment(-3).try_cast("bigint"), F.lit(0)).alias(
            "league_id"
        ),
        decode_path_segment(-2).alias("folder"),
        decode_path_segment(-1).alias("file_name"),
        F.col("content").cast("string").alias("csv_text"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("fetched_at"),
    )
    if not filesystem.exists(spark, f"{root}/{_LONG_NAMES_PATH}"):
        return files
    joined = lookup_join(
        files, spark.read.parquet(f"{root}/{_LONG_NAMES_PATH}"), ["file_name"]
    )
    return joined.withColumn("file_name", F.coalesce("long_name", "file_name")).select(
        *files.columns
    )
