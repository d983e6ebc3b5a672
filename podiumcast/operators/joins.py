"""Join a large table to a lookup table when the join keys may be skewed.

The lookup must have few rows per key, and size estimation supports only scalar and numeric array
columns. Supported join types are inner, left, semi and anti.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.functions.numbers import total
from podiumcast.scratch import materialize
from podiumcast.sizing import is_small

# The hash table that Spark builds from a broadcast lookup can be up to three times this size.
BROADCAST_BYTES = 16 * 1024 * 1024
ROWS_PER_SLICE = 200_000
# Only this many of the most frequent keys are salted. Any other key holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
_BYTES_PER_FIELD = 16
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using :func:`size_aware_join`, or a plain join if the inputs are only a few megabytes."""
    if is_small(df, lookup_df):
        return df.join(lookup_df, list(keys), how)
    return size_aware_join(df, lookup_df, keys, how)


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Materialize the lookup and estimate its size. Broadcast it if it is small; otherwise salt hot keys."""
    lookup_df = materialize(lookup_df)
    if _estimate_memory_bytes(lookup_df) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def _estimate_memory_bytes(table: DataFrame) -> int:
    sizes = [
        F.octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    sizes += [
        _BYTES_PER_FIELD * F.array_size(name).cast("bigint")
        for name, dtype in table.dtypes
        if "array" in dtype
    ]
    row_size = total(F.coalesce(size, F.lit(0)).cast("bigint") for size in sizes)
    return (
        table.agg(F.sum(row_size + _BYTES_PER_FIELD * len(table.columns))).first()[0]
        or 0
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(F.xxhash64(*keys).alias("_key"))
        .agg(F.ceil(F.count("*") / ROWS_PER_SLICE).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"))
        .limit(MAX_HOT_KEYS)
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys that have too many rows in ``df`` for one task.

    The predicate can be applied to any DataFrame with the ``keys`` columns.
    """
    return F.xxhash64(*keys).isin(
        [row["_key"] for row in _find_hot_keys(df, keys).collect()]
    )


@contextmanager
def joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily let Spark join tables co-partitioned on a subset of the join keys without reshuffling."""
    previous_value = spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF)
    spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, False)
    try:
        yield
    finally:
        spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, previous_value)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a sort-merge join that salts each hot key of ``df`` into task-sized buckets.

    Only the lookup rows of hot keys are replicated, once per bucket. A row's salt is derived from
    its ids and, to spread exact duplicates as well, its input partition. The salt is deterministic,
    so a retried task sends each row to the same partition.
    """
    hot_keys_df = F.broadcast(materialize(_find_hot_keys(df, keys)))
    n_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        # Joining on the hash also matches hot keys that contain a null.
        joined_df = input_df.withColumn("_key", F.xxhash64(*keys)).join(
            hot_keys_df, "_key", "left"
        )
        return joined_df.select(*input_df.columns, salt.alias("_salt"))

    id_cols = [
        name for name in df.columns if name.endswith(("_id", "_no"))
    ] or df.columns
    left_df = add_salt(
        df, F.pmod(F.xxhash64(*id_cols, F.spark_partition_id()), n_buckets)
    )
    right_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0).cast("bigint"), n_buckets - 1))
    )
    return left_df.join(right_df.hint("merge"), [*keys, "_salt"], how).drop("_salt")
