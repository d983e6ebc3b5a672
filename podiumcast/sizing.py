"""Tune parallelism and memory safeguards to the input size."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_BYTES = 32 * 1024 * 1024
# Just under a power of two, since Arrow's buffers grow by doubling.
BATCH_BYTES = 15 * 1024 * 1024
# Rows take roughly ten times more space in a sort than in Parquet.
SORTED_SPLIT_BYTES = 24 * 1024 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_UNKNOWN_SIZE = 2**63 - 1


def input_bytes(*dfs: DataFrame) -> int | None:
    """Return the total input size from plan statistics, or None if unknown. Does not trigger a Spark job."""
    size = 0
    for df in dfs:
        scans = df._jdf.queryExecution().analyzed().collectLeaves()
        size += sum(
            int(str(scans.apply(i).computeStats().sizeInBytes()))
            for i in range(scans.size())
        )
    return size if size < _UNKNOWN_SIZE else None


def is_small(*dfs: DataFrame) -> bool:
    size = input_bytes(*dfs)
    return size is not None and size <= SMALL_INPUT_BYTES


def use_all_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores ahead of compute-heavy work.

    Spark sizes partitions by bytes, so a large input already has enough parallelism and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, *keys) if is_small(rows) else rows


def rebalance(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle into evenly sized partitions. Rows with the same key stay together unless the partition is too large."""
    return (
        use_all_cores(rows, *keys) if is_small(rows) else rows.hint("rebalance", *keys)
    )


@contextmanager
def short_splits(rows: DataFrame) -> Iterator[None]:
    """Temporarily make the input splits of ``rows`` small enough for a task to sort in memory."""
    spark = rows.sparkSession
    previous = spark.conf.get(_MIN_PARTITIONS_CONF, None)
    min_partitions = ceil((input_bytes(rows) or 0) / SORTED_SPLIT_BYTES)
    spark.conf.set(
        _MIN_PARTITIONS_CONF,
        max(min_partitions, int(previous or spark.sparkContext.defaultParallelism)),
    )
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_MIN_PARTITIONS_CONF)
        else:
            spark.conf.set(_MIN_PARTITIONS_CONF, previous)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at ``BATCH_BYTES``, unless a limit is already configured.

    Several copies of each batch are held off-heap, and Spark's default limit is four times as large.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def task_count(
    spark: SparkSession, amount: float, least_per_task: int, most_per_task: int
) -> int:
    """Return a task count that uses as many cores as the per-task workload bounds allow."""
    usable_cores = min(
        ceil(amount / least_per_task), spark.sparkContext.defaultParallelism
    )
    return max(usable_cores, ceil(amount / most_per_task), 1)
