"""Diagnostics for the shortlists and the training set that do not require a fitted model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcast.columns import (
    CLASSES,
    DEFAULT_TOP_N,
    FEATURES,
    MAX_TOP_N,
    PLAYER_KEY,
    SHORTLIST_SIZES,
    VOTE_FEATURES,
    WINNER,
)
from podiumcast.functions.numbers import total
from podiumcast.operators.ranking import top_n_per_season
from podiumcast.operators.selection import union_by_name
from podiumcast.plans.boards import contender_board
from podiumcast.plans.features import read_training_rows
from podiumcast.plans.inputs import (
    read_contenders,
    read_podium,
    read_scores,
    build_report_grid,
    target_season,
)
from podiumcast.sources.tables import Source, read_table

_SCORING_METHODS = {"composite": "composite_score", "box": "box_score"}
_CLASS_COUNTS = ["n_out", "n_third", "n_runner_up", "n_winner"]


def _finishers_with_ranks(
    spark: SparkSession, source: Source, max_rank: int
) -> DataFrame:
    """Return podium finishers that have statistics, with a rank per scoring method (null beyond ``max_rank``)."""
    scores = read_scores(spark, source)
    finishers = read_podium(spark, source).join(scores.select(*PLAYER_KEY), PLAYER_KEY)
    for method, score_col in _SCORING_METHODS.items():
        ranks = top_n_per_season(scores, max_rank, score_col, method).select(
            *PLAYER_KEY, method
        )
        finishers = finishers.join(ranks, PLAYER_KEY, "left")
    return finishers


def shortlist_recall(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the recall of podium finishers for each shortlist size, scoring with and without votes."""
    rank_counts = (
        _finishers_with_ranks(spark, source, MAX_TOP_N)
        .unpivot("mvp_class", list(_SCORING_METHODS), "scoring", "rank")
        .groupBy("scoring", "mvp_class", "rank")
        .count()
    )
    player_count = F.coalesce("count", F.lit(0))
    return (
        build_report_grid(
            spark,
            scoring=_SCORING_METHODS,
            top_n=SHORTLIST_SIZES,
            mvp_class=CLASSES[1:],
        )
        .join(rank_counts, ["scoring", "mvp_class"], "left")
        .groupBy("scoring", "top_n", "mvp_class")
        .agg(
            F.sum(player_count).alias("n_players"),
            F.sum(
                F.when(F.col("rank") <= F.col("top_n"), player_count).otherwise(0)
            ).alias("n_shortlisted"),
        )
        .withColumn("recall", F.try_divide("n_shortlisted", "n_players"))
    )


def baseline_pick_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the per-season accuracy of three baselines that the model should outperform.

    The baselines pick the top composite score, the top box score and the league's previous winner.
    """
    previous_winner = F.lag("player_id").over(
        Window.partitionBy("league_id").orderBy("season")
    )
    hits = (
        _finishers_with_ranks(spark, source, 1)
        .filter(F.col("mvp_class") == WINNER)
        .select(
            "season",
            *[F.col(method).isNotNull().alias(method) for method in _SCORING_METHODS],
            (previous_winner == F.col("player_id")).alias("last_winner"),
        )
    )
    return (
        hits.unpivot("season", None, "baseline", "hit")
        .groupBy("baseline", "season")
        .agg(F.count("*").alias("n_races"), F.count_if("hit").alias("n_hits"))
        .withColumn("accuracy", F.col("n_hits") / F.col("n_races"))
    )


def training_class_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the training set's size and class distribution for each target season and shortlist size.

    Races are ranked once; the counts for each target are cumulative sums over earlier seasons.
    """
    contenders = contender_board(spark, source, top_n=MAX_TOP_N).select(
        "season", "score_rank", "mvp_class"
    )
    targets = read_table(spark, source, "award_votes").select(
        "season", F.lit(True).alias("is_target")
    )
    is_shortlisted = F.col("score_rank") <= F.col("top_n")
    class_counts = [
        F.count_if(is_shortlisted & (F.col("mvp_class") == mvp_class)).alias(name)
        for mvp_class, name in enumerate(_CLASS_COUNTS)
    ]
    season_counts = (
        union_by_name([contenders, targets.distinct()])
        .withColumn("top_n", F.explode(F.lit(SHORTLIST_SIZES)))
        .groupBy("season", "top_n")
        .agg(F.bool_or("is_target").alias("is_target"), *class_counts)
    )
    cumulative_window = Window.partitionBy("top_n").orderBy("season")
    prior_counts = {
        name: F.sum(name).over(cumulative_window) - F.col(name)
        for name in _CLASS_COUNTS
    }
    return (
        season_counts.withColumns(prior_counts)
        .filter("is_target")
        .select(
            F.col("season").alias("target_season"),
            "top_n",
            total(map(F.col, _CLASS_COUNTS)).alias("n_rows"),
            *_CLASS_COUNTS,
            (F.least(*_CLASS_COUNTS) > 0).alias("all_classes_seen"),
        )
    )


def feature_label_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feature's Pearson correlation with the label to detect target leakage from the votes."""
    feature_values = read_training_rows(spark, source).unpivot(
        "mvp_class", FEATURES, "feature", "value"
    )
    both_vary = (F.min("value") < F.max("value")) & (
        F.min("mvp_class") < F.max("mvp_class")
    )
    stddev_product = F.stddev_pop("value") * F.stddev_pop("mvp_class")
    pearson = F.try_divide(F.covar_pop("value", "mvp_class"), stddev_product)
    correlations = (
        feature_values.dropna()
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(both_vary, pearson).alias("correlation"),
        )
    )
    return (
        build_report_grid(spark, feature=FEATURES)
        .join(correlations, "feature", "left")
        .fillna({"n_rows": 0})
        .withColumn("from_votes", F.col("feature").isin(VOTE_FEATURES))
    )


def feature_drift(
    spark: SparkSession, source: Source, *, season: str | None = None
) -> DataFrame:
    """Measure per-feature drift between the training set and the target season's contenders.

    ``shift`` is the difference in means, in training standard deviations. A large shift or a jump in
    the null rate indicates that an upstream feed has changed and the forecast is less reliable.
    """
    contenders = read_contenders(spark, source, DEFAULT_TOP_N)
    target = target_season(spark, source, season)
    feature_values = contenders.unpivot("season", FEATURES, "feature", "value")
    in_training = F.col("season") < target
    in_target = F.col("season") == target
    value = F.col("value")
    null_indicator = F.col("value").isNull().cast("double")
    train_value = F.when(in_training, value)
    target_value = F.when(in_target, value)
    shift = F.try_divide(
        F.avg(target_value) - F.avg(train_value), F.stddev_pop(train_value)
    )
    return feature_values.groupBy("feature").agg(
        F.avg(train_value).alias("training_mean"),
        F.avg(target_value).alias("target_mean"),
        F.when(F.min(train_value) < F.max(train_value), shift).alias("shift"),
        F.avg(F.when(in_training, null_indicator)).alias("training_missing"),
        F.avg(F.when(in_target, null_indicator)).alias("target_missing"),
    )
