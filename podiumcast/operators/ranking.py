"""Select the top-k rows per group and build shortlists from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.columns import MAX_TOP_N, MIN_TOP_N, RACE_KEY
from podiumcast.scratch import materialize
from podiumcast.sizing import short_splits


def quantize_score(score: str) -> Column:
    """Convert a score to integer units of 1e-9 so that floating-point noise does not break ties."""
    return F.floor(F.col(score) * 1e9 + 0.5)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark plans this pattern with a window group limit on both sides of the shuffle. Each task emits at
    most ``limit`` rows per group, so a large group is never shuffled in full to one partition.
    """
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank) <= limit)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], rank: str
) -> DataFrame:
    """Number all rows of each group from 1, scaling to groups of any size.

    The rows are range-partitioned evenly in sort order and numbered within each partition, then
    offset by the group's row count in earlier partitions.
    """
    partition_keys = [*keys, "_stretch"]
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_stretch", F.spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_stretch")) - F.col(
        "count"
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, offset.alias("_before"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    return partitioned_df.join(
        offsets_df.filter(F.col("_before") > 0), partition_keys, "left"
    ).select(
        *df.columns,
        (local_row_number + F.coalesce("_before", F.lit(0))).cast("int").alias(rank),
    )


def top_n_per_season(
    scored: DataFrame,
    top_n: int,
    score: str = "composite_score",
    rank: str = "score_rank",
) -> DataFrame:
    """Return each race's ``top_n`` players by score. Null scores sort last and ties go to the lower id."""
    order_by = [quantize_score(score).desc_nulls_last(), "player_id"]
    return top_per_group(scored, RACE_KEY, order_by, top_n, rank)


def materialize_shortlists(shortlists: DataFrame) -> DataFrame:
    """Materialize shortlists selected from a stored table, using small splits because each task sorts all its input."""
    with short_splits(shortlists):
        return materialize(shortlists)


def check_shortlist_size(top_n: int) -> None:
    if not MIN_TOP_N <= top_n <= MAX_TOP_N:
        raise ValueError(
            f"The shortlist size must be {MIN_TOP_N} to {MAX_TOP_N}, not {top_n}."
        )
