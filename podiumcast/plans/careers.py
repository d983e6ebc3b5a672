"""Award history: player career statistics and winning margins."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcast.columns import PLAYER_KEY, RACE_KEY, RUNNER_UP, VOTE_COUNTS, WINNER
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.labels import complete_labels, rank_podium
from podiumcast.plans.inputs import read_podium, read_scores, read_votes
from podiumcast.scratch import materialize
from podiumcast.sources.tables import Source


def prior_season_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build features from each player's prior scores and awards in the league, avoiding target leakage."""
    player_seasons = complete_labels(
        read_scores(spark, source), read_podium(spark, source)
    )
    # Each window partition has at most one row per season.
    career_window = Window.partitionBy("player_id", "league_id").orderBy("season")
    prior_window = career_window.rowsBetween(Window.unboundedPreceding, -1)
    return player_seasons.select(
        *PLAYER_KEY,
        F.lag("season").over(career_window).alias("prev_season"),
        F.lag("composite_score").over(career_window).alias("prev_score"),
        F.lag("vote_points").over(career_window).alias("prev_vote_points"),
        F.lag("mvp_class").over(career_window).alias("prev_class"),
        F.count("*").over(prior_window).alias("earlier_seasons"),
        F.count_if(F.col("mvp_class") > 0).over(prior_window).alias("earlier_podiums"),
        F.count_if(F.col("mvp_class") == WINNER)
        .over(prior_window)
        .alias("earlier_wins"),
    )


def career_award_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise award results across all leagues and seasons for each player on a ballot.

    ``award_share`` is the sum of the player's share of total vote points in each race.
    """
    votes = materialize(read_votes(spark, source).select(*PLAYER_KEY, "vote_points"))
    race_totals = votes.groupBy(*RACE_KEY).agg(
        F.sum("vote_points").alias("race_points")
    )
    ballots = complete_labels(
        lookup_join(votes, race_totals, RACE_KEY), rank_podium(votes)
    )
    points_share = F.coalesce(F.try_divide("vote_points", "race_points"), F.lit(0.0))
    return ballots.groupBy("player_id").agg(
        F.count("*").alias("n_ballots"),
        F.count_distinct("league_id").alias("n_leagues"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.sum(F.coalesce("vote_points", F.lit(0))).alias("total_points"),
        F.count_if(F.col("mvp_class") > 0).alias("n_podiums"),
        F.count_if(F.col("mvp_class") == WINNER).alias("n_wins"),
        F.sum(points_share).alias("award_share"),
    )


def race_margins(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each race's winning margin in points and the winner's share of points and first-place votes."""
    votes = materialize(read_votes(spark, source).select(*PLAYER_KEY, *VOTE_COUNTS))

    def max_for_class(mvp_class: int, column: str) -> Column:
        return F.max(F.when(F.col("mvp_class") == mvp_class, F.col(column)))

    return (
        complete_labels(votes, rank_podium(votes))
        .groupBy(*RACE_KEY)
        .agg(
            max_for_class(WINNER, "player_id").alias("winner_id"),
            max_for_class(RUNNER_UP, "player_id").alias("runner_up_id"),
            (
                max_for_class(WINNER, "vote_points")
                - max_for_class(RUNNER_UP, "vote_points")
            ).alias("lead"),
            F.try_divide(
                max_for_class(WINNER, "vote_points"), F.sum("vote_points")
            ).alias("points_share"),
            F.try_divide(
                max_for_class(WINNER, "vote_first"), F.sum("vote_first")
            ).alias("first_place_share"),
        )
    )
