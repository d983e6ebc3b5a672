"""Small-file I/O and directory metadata helpers for any Hadoop file system configured in Spark."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def has_csv_files(
    spark: SparkSession, path: str, pattern: str = "*.{csv,csv.gz}"
) -> bool:
    """Return whether ``path`` is a CSV file or a directory containing files that match ``pattern``."""
    if not is_directory(spark, path):
        return str(path).endswith((".csv", ".csv.gz"))
    fs, glob_path = resolve_path(spark, f"{path}/{pattern}")
    return bool(fs.globStatus(glob_path))


def list_partition_dirs(spark: SparkSession, path: str, depth: int) -> list[str]:
    """List the ``name=value`` partition directories ``depth`` levels below ``path``, as relative paths."""
    fs, hadoop_path = resolve_path(spark, path)
    names = [
        name
        for status in fs.listStatus(hadoop_path)
        if "=" in (name := status.getPath().getName())
    ]
    if depth == 1:
        return names
    return [
        f"{name}/{subdir}"
        for name in names
        for subdir in list_partition_dirs(spark, f"{path}/{name}", depth - 1)
    ]


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a directory to ``destination``, which must not already exist."""
    (fs, src_path), (_, dst_path) = resolve_path(spark, path), resolve_path(
        spark, destination
    )
    if not fs.exists(dst_path.getParent()):
        fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not move {path} to {destination}.")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint for detecting added, replaced or removed files under ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}: {summary.getFileCount()} files, {summary.getLength()} bytes, at {modified_at}"


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, such as a feature list or a progress marker."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(value, indent=2), "utf-8"))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Return None if it is missing or invalid JSON, e.g. after a partial write."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
