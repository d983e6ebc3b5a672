"""Intermediate tables in the cluster's shared checkpoint directory.

A result reused by several steps is materialized once as Parquet. Unlike a cache, it survives
executor loss, supports column pruning, and gives the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from podiumcast.filesystem import resolve_path

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="podiumcast-"))
    return sc.getCheckpointDir()


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output path: ``output`` if set, otherwise a unique path in the checkpoint directory."""
    return str(output) if output else _unique_folder_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = _unique_folder_path(spark, "table")
    df.write.mode("errorifexists").parquet(path)
    if (table_paths := _scoped_tables.get()) is not None:
        table_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Unlike a Parquet round trip, this preserves partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created inside the block."""
    table_paths: list[str] = []
    token = _scoped_tables.set(table_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in table_paths:
            filesystem, resolved_path = resolve_path(spark, path)
            filesystem.delete(resolved_path, True)
