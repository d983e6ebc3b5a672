"""Streaming jobs that update podiums, shortlists and forecasts as vote counts arrive.

A recount can lower a total and bring a player back into the ranking, so each job stores every
player's latest values and re-ranks each race affected by a batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast import filesystem
from podiumcast.columns import (
    BOX_METRICS,
    DEFAULT_TOP_N,
    FEATURES,
    PLAYER_KEY,
    PROBABILITY_COLUMNS,
    RACE_KEY,
    SCORE_COLUMNS,
    VOTE_COUNTS,
    build_schema,
)
from podiumcast.model.classifier import PodiumModel
from podiumcast.model.settings import FULL_SETTINGS, BoostingSettings
from podiumcast.operators.features import join_team_stats, join_votes, score_races
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.labels import complete_labels, rank_podium
from podiumcast.operators.ranking import (
    check_shortlist_size,
    materialize_shortlists,
    top_n_per_season,
)
from podiumcast.operators.selection import (
    filter_season,
    filter_before_season,
    union_by_name,
)
from podiumcast.operators.versions import (
    current_votes,
    keep_latest_per_key,
    nullify_non_finite,
)
from podiumcast.plans.boards import BOARD_COLUMNS
from podiumcast.plans.inputs import (
    read_player_features,
    read_podium,
    read_teams,
    target_season,
)
from podiumcast.scratch import materialize, output_folder
from podiumcast.sources.sinks import write_parquet
from podiumcast.sources.tables import Source
from podiumcast.streaming.feeds import DEFAULT_BATCHES, apply_batches, read_feed
from podiumcast.streaming.live_table import LiveTable


def _ranking_table(
    spark: SparkSession, path: str, columns: list[str], rank_column: str
) -> LiveTable:
    """Create a table of the latest row per race and rank. Races never lose players, so no stale ranks remain."""
    return LiveTable(
        spark,
        path,
        build_schema(*columns),
        lambda df: keep_latest_per_key(df, [*RACE_KEY, rank_column], "batch_id"),
    )


def stream_podium_labels(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each race's podium as vote counts and recounts arrive."""
    output = output_folder(spark, output)
    feed = read_feed(spark, source, "award_votes", output, batches)
    votes_table = LiveTable(
        spark, f"{output}/live_podium_counts", feed.schema, current_votes
    )
    podium_table = _ranking_table(
        spark,
        f"{output}/live_podium",
        [*PLAYER_KEY, "mvp_class", "vote_points"],
        "mvp_class",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_rows = votes_table.read_races(votes_table.append(batch, batch_id))
        podium_table.append(rank_podium(affected_rows), batch_id, reduced=True)

    apply_batches(feed, f"{output}/checkpoints/podium", process_batch)
    return podium_table.read()


def stream_contender_board(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    top_n: int = DEFAULT_TOP_N,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each race's shortlist as statistics and votes arrive, in any order.

    Missing statistics are excluded from a player's score rather than imputed, so races are
    independent and only those in a batch need to be re-ranked.
    """
    check_shortlist_size(top_n)
    output = output_folder(spark, output)
    is_vote = F.col("is_vote")
    players = read_feed(spark, source, "player_seasons", output, batches).select(
        *PLAYER_KEY,
        "player_name",
        *BOX_METRICS,
        "fetched_at",
        F.lit(False).alias("is_vote"),
    )
    votes = read_feed(spark, source, "award_votes", output, batches).withColumn(
        "is_vote", F.lit(True)
    )
    feed = union_by_name([nullify_non_finite(players, BOX_METRICS), votes])

    def keep_latest(df: DataFrame) -> DataFrame:
        return keep_latest_per_key(
            df, ["is_vote", *PLAYER_KEY], "fetched_at", *VOTE_COUNTS
        )

    state_table = LiveTable(
        spark, f"{output}/live_board_figures", feed.schema, keep_latest
    )
    board_table = _ranking_table(
        spark, f"{output}/live_board", BOARD_COLUMNS, "score_rank"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_rows = state_table.read_races(state_table.append(batch, batch_id))
        panel = materialize(
            join_votes(
                affected_rows.filter(~is_vote).drop(*VOTE_COUNTS),
                affected_rows.filter(is_vote),
            )
        )
        board_table.append(
            top_n_per_season(score_races(panel), top_n), batch_id, reduced=True
        )

    apply_batches(feed, f"{output}/checkpoints/board", process_batch)
    return board_table.read()


def _prepare_forecast(
    spark: SparkSession,
    source: Source,
    artifact_dir: str,
    season: str | None,
    top_n: int,
    settings: BoostingSettings,
) -> dict:
    """Return the forecast metadata. On the first run, fit the model and save it with the season's statistics."""
    metadata = filesystem.read_json(spark, f"{artifact_dir}/prepared.json")
    if metadata is None:
        forecast_season = target_season(spark, source, season)
        teams = read_teams(spark, source)
        players = read_player_features(spark, source)
        # Team statistics do not affect the score, so join them after the top-N filter.
        shortlists = materialize_shortlists(
            top_n_per_season(filter_before_season(players, forecast_season), top_n)
        )
        history = join_team_stats(
            shortlists, filter_before_season(teams, forecast_season)
        )
        training_data = materialize(
            complete_labels(history, read_podium(spark, source))
        )
        PodiumModel.fit(training_data, FEATURES, settings).save(
            spark, f"{artifact_dir}/model"
        )
        candidates = filter_season(players, forecast_season).drop(
            *VOTE_COUNTS, *SCORE_COLUMNS
        )
        write_parquet(
            join_team_stats(candidates, filter_season(teams, forecast_season)),
            f"{artifact_dir}/players",
        )
        metadata = {"season": forecast_season, "top_n": top_n}
        filesystem.write_json(spark, f"{artifact_dir}/prepared.json", metadata)
    elif season not in (None, metadata["season"]) or top_n != metadata["top_n"]:
        raise ValueError(
            f"This output follows {metadata}; use a new one for another forecast."
        )
    return metadata


def stream_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Re-score a league's contenders with a saved model whenever new vote counts arrive.

    The first run saves the season, the model and the player statistics; later runs reuse them.
    """
    check_shortlist_size(top_n)
    output = output_folder(spark, output)
    artifact_dir = f"{output}/live_forecast_inputs"
    forecast_season = _prepare_forecast(
        spark, source, artifact_dir, season, top_n, settings
    )["season"]
    model = PodiumModel.load(spark, f"{artifact_dir}/model")
    players = spark.read.parquet(f"{artifact_dir}/players")

    feed = filter_season(
        read_feed(spark, source, "award_votes", output, batches), forecast_season
    )
    votes_table = LiveTable(
        spark, f"{output}/live_forecast_counts", feed.schema, current_votes
    )
    columns = [*PLAYER_KEY, "composite_score", "score_rank", *PROBABILITY_COLUMNS]
    forecast_table = _ranking_table(
        spark, f"{output}/live_forecast", columns, "score_rank"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_races = (
            votes_table.append(batch, batch_id).select(*RACE_KEY).distinct()
        )
        panel = materialize(
            join_votes(
                lookup_join(players, affected_races, RACE_KEY, "left_semi"),
                votes_table.read_races(affected_races),
            )
        )
        forecast_table.append(
            model.predict_proba(top_n_per_season(score_races(panel), top_n)),
            batch_id,
            reduced=True,
        )

    apply_batches(feed, f"{output}/checkpoints/forecast", process_batch)
    return forecast_table.read()
