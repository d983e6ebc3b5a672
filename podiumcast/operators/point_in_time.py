"""Impute and standardise each season using only statistics from that season and earlier ones.

Running totals of value counts, rather than raw rows, are carried forward to later seasons. This
avoids joining each season to all subsequent ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.operators import medians
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.scaling import STATISTICS, statistics_from_counts, z_score
from podiumcast.scratch import materialize

_GROUP_KEYS = ["season_no", "metric"]


def _cumulative_totals(
    counts_df: DataFrame, bin_keys: Sequence[str], n_seasons: int, **agg_fns: Callable
) -> DataFrame:
    """Compute cumulative aggregates up to and including each season, per metric and ``bin_keys``.

    ``agg_fns`` maps column names to aggregate functions. Each running total is forward-filled until
    the next season that updates it, so every output row is generated exactly once.
    """
    per_season_df = counts_df.groupBy(*_GROUP_KEYS, *bin_keys).agg(
        *[fn(name).alias(name) for name, fn in agg_fns.items()]
    )
    window = Window.partitionBy("metric", *bin_keys).orderBy("season_no")
    running_totals = {name: fn(name).over(window) for name, fn in agg_fns.items()}
    valid_to = F.lead("season_no", default=n_seasons + 1).over(window) - 1
    cumulative_df = per_season_df.withColumns({**running_totals, "until": valid_to})
    return cumulative_df.withColumn(
        "season_no", F.explode(F.sequence("season_no", "until"))
    ).drop("until")


def _cumulative_value_counts(counts_df: DataFrame, n_seasons: int) -> DataFrame:
    """Return compact value counts for each season that preserve the statistics of all values up to it.

    Only a few histogram bins ever contain a median. In each of the others, the values are replaced by
    their mean, and their sum of squared deviations is kept as ``scatter``.
    """
    binned_df = medians.with_bins(counts_df, ["metric"])
    histograms_df = _cumulative_totals(binned_df.dropna(), ["bin"], n_seasons, n=F.sum)
    median_ranges_df = medians.find_median_range(
        histograms_df.withColumns({"low": F.col("bin"), "high": F.col("bin")}),
        _GROUP_KEYS,
    )
    median_bins_df = median_ranges_df.select(
        "metric",
        F.explode(F.array("low", "high")).alias("bin"),
        F.lit(True).alias("holds_median"),
    )
    value = F.col("value")
    bin_offset = F.col("value") - F.col("bin_start")
    moments_df = lookup_join(
        binned_df, median_bins_df.distinct(), ["metric", "bin"]
    ).withColumns(
        {
            "exact": F.when(F.col("holds_median"), value),
            "distances": F.col("n") * bin_offset,
            "squares": F.col("n") * bin_offset * bin_offset,
            "low": value,
            "high": value,
        }
    )
    agg_fns = {
        "n": F.sum,
        "distances": F.sum,
        "squares": F.sum,
        "low": F.min,
        "high": F.max,
        "bin_start": F.max,
    }
    return _cumulative_totals(
        moments_df, ["bin", "exact"], n_seasons, **agg_fns
    ).selectExpr(
        *_GROUP_KEYS,
        "least(greatest(bin_start + distances / n, low), high) AS value",
        "n",
        "if(low < high, squares - pow(distances, 2) / n, 0) AS scatter",
    )


def clean_as_of_season(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Replace ``metrics`` with z-scores of their median-imputed values, without leakage from later seasons."""
    counts_df = materialize(medians.value_counts(df, metrics, ["season"]))
    # An unpartitioned window is safe here because it holds only one small row per season.
    season_no = F.row_number().over(Window.orderBy("season"))
    seasons_df = materialize(
        counts_df.select("season")
        .dropna()
        .distinct()
        .withColumn("season_no", season_no)
    )

    cumulative_df = _cumulative_value_counts(
        lookup_join(counts_df, seasons_df, ["season"], "inner"), seasons_df.count()
    )
    by_season = (
        statistics_from_counts(cumulative_df, _GROUP_KEYS)
        .groupBy("season_no")
        .pivot("metric", list(metrics))
    )
    pivoted_df = by_season.agg(*[F.max(name).alias(name) for name in STATISTICS])
    stats_df = materialize(pivoted_df.join(seasons_df, "season_no").drop("season_no"))

    def impute_and_standardize(metric: str) -> Column:
        median, mean, stddev = (f"{metric}_{name}" for name in STATISTICS)
        return z_score(f"coalesce({metric}, {median})", mean, stddev)

    joined_df = lookup_join(df, stats_df, ["season"])
    return joined_df.withColumns(
        {metric: impute_and_standardize(metric) for metric in metrics}
    ).select(*df.columns)
