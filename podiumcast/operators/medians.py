"""Compute exact medians of columns that are too large for one task.

Spark's built-in ``median`` holds every distinct value of a group in one task's memory. Here values
are first counted, which map-side aggregation makes cheap. While a group still has too many
distinct values, a histogram locates the range containing its median and all values are clamped to
that range. This preserves the median while eliminating nearly all distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.operators.joins import lookup_join
from podiumcast.scratch import materialize

MAX_VALUES_PER_TASK = 200_000
HISTOGRAM_BINS = 5_000


def value_counts(
    df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` of each ``metric``, including nulls."""
    unpivoted_df = df.unpivot(list(by), list(metrics), "metric", "value")
    return unpivoted_df.groupBy(*by, "metric", "value").agg(F.count("*").alias("n"))


def with_medians(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's ``median_value`` to its value counts."""
    counts_df = materialize(counts_df)
    return lookup_join(counts_df, exact_medians(counts_df, keys), keys)


def exact_medians(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``median_value`` from materialized value counts for every group that has a finite value.

    With an even number of values, the median is the mean of the middle two.
    """
    counts_df = counts_df.filter(F.col("value").isNotNull())
    while (
        not counts_df.groupBy(*keys)
        .count()
        .filter(F.col("count") > MAX_VALUES_PER_TASK)
        .isEmpty()
    ):
        counts_df = materialize(_compact_value_counts(counts_df, keys))
    median_ranges_df = find_median_range(
        counts_df.withColumns({"low": F.col("value"), "high": F.col("value")}), keys
    )
    return median_ranges_df.selectExpr(
        *keys, "if(low = high, low, low / 2 + high / 2) AS median_value"
    )


def with_bins(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``bin`` and ``bin_start`` of each non-null value in its group's histogram."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bounds_df = counts_df.groupBy(*keys).agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    # Halving keeps the width finite for values near the limits of a double.
    scale = F.when(high - low < float("inf"), 1.0).otherwise(0.5)
    width = F.when(high > low, high * scale - low * scale).otherwise(1.0)
    fraction = F.col("bin") / HISTOGRAM_BINS
    return (
        lookup_join(counts_df, bounds_df, keys)
        .withColumn(
            "bin", F.floor((value * scale - low * scale) / width * HISTOGRAM_BINS)
        )
        .withColumn("bin_start", low * (1 - fraction) + high * fraction)
        .drop("low", "high")
    )


def find_median_range(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the range containing each group's middle values, given disjoint bins (``low``, ``high``, ``n``)."""
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("low").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_df = bins_df.withColumns(
        {
            "up_to": F.sum("n").over(running_window),
            "size": F.sum("n").over(group_window),
        }
    )
    median_bins_df = cumulative_df.filter(
        (2 * F.col("up_to") >= F.col("size"))
        & (2 * (F.col("up_to") - F.col("n")) <= F.col("size"))
    )
    # If the median falls between two bins, the middle values are the first bin's max and the second bin's min.
    bounds = F.max("low"), F.min("high")
    return median_bins_df.groupBy(*keys).agg(
        F.least(*bounds).alias("low"), F.greatest(*bounds).alias("high")
    )


def _compact_value_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clamp values to their group's median range and re-aggregate the counts, preserving the medians."""
    bins_df = (
        with_bins(counts_df, keys)
        .groupBy(*keys, "bin")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("n").alias("n"),
        )
    )
    return (
        lookup_join(counts_df, find_median_range(bins_df, keys), keys)
        .groupBy(*keys, F.greatest("low", F.least("value", "high")).alias("value"))
        .agg(F.sum("n").alias("n"))
    )
