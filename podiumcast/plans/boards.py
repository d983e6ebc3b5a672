"""Jobs that build and compare contender shortlists."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcast.columns import DEFAULT_TOP_N, MAX_TOP_N, MIN_TOP_N, PLAYER_KEY, RACE_KEY
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.labels import complete_labels
from podiumcast.operators.neighbours import nearest_neighbours
from podiumcast.operators.ranking import (
    check_shortlist_size,
    materialize_shortlists,
    top_n_per_season,
)
from podiumcast.operators.selection import (
    fetched_before,
    filter_season,
    filter_before_season,
)
from podiumcast.plans.inputs import (
    read_player_features,
    read_podium,
    read_scores,
    score_downloads,
    target_season,
)
from podiumcast.plans.stored import stored_contenders
from podiumcast.scratch import materialize, output_folder
from podiumcast.session import run_concurrently
from podiumcast.sources.sinks import quarantine_rows, write_parquet
from podiumcast.sources.tables import Source, read_table

BOARD_COLUMNS = [*PLAYER_KEY, "player_name", "composite_score", "score_rank"]
PLAYING_STYLE_METRICS = ["pts", "reb", "ast", "stl", "blk", "mins"]


def contender_board(
    spark: SparkSession,
    source: Source,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    features: str | None = None,
    labels: str | None = None,
) -> DataFrame:
    """Return each race's top contenders by composite score, labelled with their actual results.

    The score is the mean of points, rebounds, assists and both vote counts, each min-max scaled
    within the race. If ``season`` is omitted, all seasons are included. If paths to stored
    ``features`` and ``labels`` are given, no other inputs are read.
    """
    if features or labels:
        return stored_contenders(spark, features, labels, top_n, season).select(
            *BOARD_COLUMNS, "mvp_class"
        )
    check_shortlist_size(top_n)
    board = top_n_per_season(read_scores(spark, source, season), top_n).select(
        *BOARD_COLUMNS
    )
    return complete_labels(board, read_podium(spark, source))


def vote_free_contenders(
    spark: SparkSession, source: Source, *, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Shortlist contenders from box scores only, for use before votes are available.

    ``on_board`` indicates whether the player is also on the shortlist scored with votes.
    """
    check_shortlist_size(top_n)
    scores = read_scores(spark, source)
    shortlist = top_n_per_season(scores, top_n, "box_score", "box_rank").select(
        *PLAYER_KEY, "player_name", "box_score", "box_rank"
    )
    board = top_n_per_season(scores, top_n).select(
        *PLAYER_KEY, F.lit(True).alias("on_board")
    )
    labelled = complete_labels(shortlist, read_podium(spark, source))
    return labelled.join(board, PLAYER_KEY, "left").fillna({"on_board": False})


def ballot_seasons(spark: SparkSession, source: Source) -> DataFrame:
    """List the seasons that can be forecast in each league, marking the latest as the default."""
    league_window = Window.partitionBy("league_id").orderBy("season")
    ballots = read_table(spark, source, "award_votes").groupBy(*RACE_KEY)
    return ballots.agg(F.count_distinct("player_id").alias("n_players")).select(
        *RACE_KEY,
        F.row_number().over(league_window).alias("season_no"),
        F.lead("season").over(league_window).isNull().alias("is_default"),
        "n_players",
    )


def _resolve_requests(requests: DataFrame, ballots: DataFrame) -> DataFrame:
    """Deduplicate requests, apply defaults and set ``reject_reason`` on invalid requests."""
    defaults = ballots.groupBy("league_id").agg(F.max("season").alias("default_season"))
    with_defaults = lookup_join(
        requests.distinct(), defaults, ["league_id"]
    ).withColumns(
        {
            "season": F.coalesce("season", "default_season"),
            "top_n": F.coalesce("top_n", F.lit(DEFAULT_TOP_N)),
        }
    )
    valid_races = ballots.select(*RACE_KEY, F.lit(True).alias("has_ballot")).distinct()
    reason = (
        F.when(F.col("league_id").isNull(), "no_league")
        .when(F.col("default_season").isNull(), "league_without_ballots")
        .when(F.col("has_ballot").isNull(), "season_without_ballot")
        .when(~F.col("top_n").between(MIN_TOP_N, MAX_TOP_N), "top_n_out_of_range")
    )
    return lookup_join(with_defaults, valid_races, RACE_KEY).select(
        *requests.columns, reason.alias("reject_reason")
    )


def answer_board_requests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process a batch of user requests, each specifying a league, season and shortlist size.

    Each race is ranked once, up to ``MAX_TOP_N``, regardless of how often it is requested. Invalid
    requests are quarantined with a rejection reason.
    """
    output = output_folder(spark, output)
    requests, ballots = (
        read_table(spark, source, name) for name in ("board_requests", "award_votes")
    )
    resolved = materialize(_resolve_requests(requests, ballots))
    is_valid = F.col("reject_reason").isNull()
    quarantine_rows(
        resolved.filter(~is_valid),
        f"{output}/rejected_requests",
        "requests were rejected",
    )

    board = top_n_per_season(read_scores(spark, source), MAX_TOP_N).select(
        *BOARD_COLUMNS
    )
    responses = (
        lookup_join(resolved.filter(is_valid), board, RACE_KEY, "inner")
        .filter(F.col("score_rank") <= F.col("top_n"))
        .select(
            "request_id", "score_rank", *PLAYER_KEY, "player_name", "composite_score"
        )
    )
    return write_parquet(responses, f"{output}/answers")


def shortlist_changes(
    spark: SparkSession,
    source: Source,
    *,
    since: str = "2024-01-01",
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Report shortlist entries, exits and rank changes caused by data fetched on or after ``since``."""
    check_shortlist_size(top_n)
    players, votes = (
        read_table(spark, source, name) for name in ("player_seasons", "award_votes")
    )
    snapshot_filters = {"old_rank": fetched_before(since), "new_rank": F.lit(True)}

    def build_board(rank_col: str) -> DataFrame:
        scores = score_downloads(
            players.filter(snapshot_filters[rank_col]),
            votes.filter(snapshot_filters[rank_col]),
        )
        return top_n_per_season(scores, top_n, rank=rank_col).select(
            *PLAYER_KEY, rank_col
        )

    old_board, new_board = run_concurrently(spark, build_board, snapshot_filters)
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .otherwise("down")
    )
    joined = old_board.join(new_board, PLAYER_KEY, "full")
    return joined.filter(~old_rank.eqNullSafe(new_rank)).withColumn(
        "movement", movement
    )


def similar_past_contenders(
    spark: SparkSession,
    source: Source,
    *,
    season: str | None = None,
    neighbours: int = 5,
) -> DataFrame:
    """Return the most similar past contenders, with their results, for each contender in a season.

    Similarity is Euclidean distance over six standardised per-game metrics, across all leagues.
    """
    resolved_season = target_season(spark, source, season)
    shortlist = top_n_per_season(
        read_player_features(spark, source, PLAYING_STYLE_METRICS), DEFAULT_TOP_N
    )
    style_features = shortlist.select(*PLAYER_KEY, *PLAYING_STYLE_METRICS).fillna(
        0.0, PLAYING_STYLE_METRICS
    )
    board = materialize_shortlists(
        complete_labels(style_features, read_podium(spark, source))
    )

    column_renames = {
        **{name: f"past_{name}" for name in PLAYER_KEY},
        "mvp_class": "past_class",
    }
    past_contenders = filter_before_season(board, resolved_season).withColumnsRenamed(
        column_renames
    )
    contenders = filter_season(board, resolved_season).drop("season", "mvp_class")
    return nearest_neighbours(
        contenders, past_contenders, PLAYING_STYLE_METRICS, neighbours
    )
