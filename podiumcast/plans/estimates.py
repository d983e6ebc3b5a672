"""Approximate aggregations using mergeable sketches with bounded memory."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcast.columns import BOX_METRICS, PLAYER_KEY
from podiumcast.operators.ranking import quantize_score
from podiumcast.plans.inputs import read_players, read_scores
from podiumcast.sources.tables import Source, read_table

BENCHMARK_METRICS = [*BOX_METRICS, "mins"]
BENCHMARK_PERCENTILES = [5, 25, 50, 75, 95, 99]

# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_REGISTER_BITS = 15
_PERCENTILE_STEPS = 250


def approx_season_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate per-season percentiles of the main metrics, as benchmarks for contenders."""
    metric_values = read_players(spark, source).unpivot(
        "season", BENCHMARK_METRICS, "metric", "value"
    )
    probabilities = [pct / 100 for pct in BENCHMARK_PERCENTILES]
    quantiles = (
        metric_values.dropna()
        .groupBy("season", "metric")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", probabilities, _RANK_ACCURACY).alias(
                "estimate"
            ),
        )
    )
    percentile_pairs = F.inline(
        F.arrays_zip(F.lit(BENCHMARK_PERCENTILES).alias("pct"), "estimate")
    )
    return quantiles.select("season", "metric", "n_values", percentile_pairs).select(
        "season", "metric", "pct", "n_values", "estimate"
    )


def approx_distinct_players(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate per-season and cumulative distinct player counts."""
    season_sketches = (
        read_table(spark, source, "player_seasons")
        .groupBy("season")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("player_id", _REGISTER_BITS).alias("players"),
        )
    )
    # An unpartitioned window is safe here: there is only one sketch per season.
    cumulative_sketch = F.hll_union_agg("players").over(Window.orderBy("season"))
    return season_sketches.select(
        "season",
        "n_rows",
        F.hll_sketch_estimate("players").alias("players_in_season"),
        F.hll_sketch_estimate(cumulative_sketch).alias("players_so_far"),
    )


def approx_score_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each player-season's all-time score percentile to within 0.005, without a global sort.

    A fixed number of quantiles is computed in one pass and used to bucketize the scores.
    """
    scores = read_scores(spark, source).select(
        *PLAYER_KEY,
        "composite_score",
        (quantize_score("composite_score") / 1e9).alias("rounded")
    )
    probabilities = [
        step / _PERCENTILE_STEPS for step in range(1, _PERCENTILE_STEPS + 1)
    ]
    quantiles = scores.approxQuantile("rounded", probabilities, 1 / _RANK_ACCURACY)
    # Tied scores can produce duplicate quantiles; the dict keeps the highest probability for each.
    percentile_by_split = {
        float("-inf"): 0.0,
        **dict(zip(quantiles, probabilities)),
        1.0: 1.0,
    }
    bucketizer = Bucketizer(
        splits=[*percentile_by_split, float("inf")],
        inputCol="rounded",
        outputCol="step",
    )
    percentile = F.get(
        F.lit(list(percentile_by_split.values())), F.col("step").cast("int")
    )
    return bucketizer.transform(scores).select(
        *PLAYER_KEY, "composite_score", percentile.alias("score_percentile")
    )
