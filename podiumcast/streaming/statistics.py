"""Streaming jobs over typed player and team rows.

Duplicates and join matches can arrive years late. State is therefore kept in tables partitioned by
download date rather than in Spark's state store, and each batch reads only the affected dates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.columns import BOX_METRICS, PLAYER_KEY, TEAM_KEY, build_schema
from podiumcast.functions.numbers import finite, total
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.selection import union_by_name
from podiumcast.operators.versions import (
    as_player_versions,
    fold_player_versions,
    keep_latest_per_key,
    nullify_non_finite,
)
from podiumcast.plans.refresh import PLAYER_SUMMARY
from podiumcast.scratch import output_folder
from podiumcast.sources.tables import Source
from podiumcast.streaming.feeds import DEFAULT_BATCHES, apply_batches, read_feed
from podiumcast.streaming.live_table import LiveTable

# A team row fetched within this interval after a player row belongs to the same download run.
SAME_RUN_TOLERANCE = timedelta(seconds=3600)

_VERSION_KEY = [*PLAYER_KEY, "fetched_at"]
_PAIR_COLUMNS = [
    *PLAYER_KEY,
    "player_fetched_at",
    "team_fetched_at",
    "team_id",
    "pts",
    "w",
    "w_pct",
]
_LEAGUE_DAY_KEY = ["league_id", "fetch_date"]
_DAILY_COUNTS = ["n_delivered", "n_distinct", "n_incomplete"]


def _day_partitions() -> dict[str, Column]:
    return {"fetch_day": F.col("fetched_at").cast("date").cast("string")}


def _year_partitions() -> dict[str, Column]:
    return {"fetch_year": F.year("fetch_date").cast("string")}


def stream_current_players(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert incoming player rows into a table holding the latest version of each player-season."""
    output = output_folder(spark, output)
    versions = as_player_versions(
        read_feed(spark, source, "player_seasons", output, batches)
    )
    table = LiveTable(
        spark, f"{output}/live_players", versions.schema, fold_player_versions
    )
    apply_batches(versions, f"{output}/checkpoints/current_players", table.append)
    return table.read().select(*PLAYER_SUMMARY, "first_fetched_at", "fetched_at")


def _explode_date_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start.cast("date"), end.cast("date")))


def pair_with_teams(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Join player rows to their team's rows from the same download run.

    The join key includes the player's download date, which limits the range join to that day's candidates.
    """
    player_time = F.col("player_fetched_at")
    team_time = F.col("team_fetched_at")
    player_side = players.select(
        *PLAYER_KEY, "team_id", "pts", F.col("fetched_at").alias("player_fetched_at")
    )
    team_side = teams.select(
        *TEAM_KEY, "w", "w_pct", F.col("fetched_at").alias("team_fetched_at")
    )
    pairs = lookup_join(
        player_side.withColumn("day", player_time.cast("date")),
        team_side.withColumn(
            "day", _explode_date_range(team_time - SAME_RUN_TOLERANCE, team_time)
        ),
        [*TEAM_KEY, "day"],
        "inner",
    )
    return pairs.filter(
        team_time.between(player_time, player_time + SAME_RUN_TOLERANCE)
    ).select(*_PAIR_COLUMNS)


def stream_player_team_join(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join incoming player rows to team rows fetched up to an hour later, without duplicates.

    Either side may arrive first: a pair is emitted by the batch in which its second row arrives.
    """
    output = output_folder(spark, output)
    is_team = F.col("is_team")
    fetched_at = F.col("fetched_at")
    players = read_feed(spark, source, "player_seasons", output, batches).dropna(
        subset="team_id"
    )
    teams = read_feed(spark, source, "team_seasons", output, batches)
    feed = union_by_name(
        [
            players.select(
                *_VERSION_KEY, "team_id", "pts", F.lit(False).alias("is_team")
            ),
            teams.select(
                *TEAM_KEY,
                F.lit(0).alias("player_id"),
                "fetched_at",
                "w",
                "w_pct",
                F.lit(True).alias("is_team"),
            ),
        ]
    )
    feed = nullify_non_finite(feed, ["pts", "w", "w_pct"])
    state_table = LiveTable(
        spark,
        f"{output}/player_team_rows",
        feed.schema,
        lambda df: df.distinct(),
        _day_partitions,
    )
    pairs_table = LiveTable(
        spark,
        f"{output}/player_team_pairs",
        build_schema(*_PAIR_COLUMNS),
        lambda df: df.distinct(),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lookup_dates = batch.select(
            "league_id",
            _explode_date_range(
                fetched_at - SAME_RUN_TOLERANCE, fetched_at + SAME_RUN_TOLERANCE
            ).alias("fetched_at"),
        )
        deduplicated = batch.distinct().join(
            state_table.read_before(batch_id, batch),
            [*_VERSION_KEY, "team_id", "is_team"],
            "anti",
        )
        new_rows = state_table.append(deduplicated, batch_id, reduced=True)
        existing_rows = state_table.read_before(batch_id, lookup_dates)
        new_player_pairs = pair_with_teams(
            new_rows.filter(~is_team),
            new_rows.unionByName(existing_rows).filter(is_team),
        )
        pairs_table.append(
            new_player_pairs.unionByName(
                pair_with_teams(
                    existing_rows.filter(~is_team), new_rows.filter(is_team)
                )
            ),
            batch_id,
        )

    apply_batches(feed, f"{output}/checkpoints/pairs", process_batch)
    return pairs_table.read()


def stream_download_health(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Monitor the statistics feed for duplicate rows and missing metrics, by league and day."""
    output = output_folder(spark, output)
    n_missing = total(finite(metric).isNull().cast("int") for metric in BOX_METRICS)
    feed = read_feed(spark, source, "player_seasons", output, batches).select(
        *_VERSION_KEY, (n_missing > 0).alias("incomplete")
    )

    def keep_latest(totals: DataFrame) -> DataFrame:
        return keep_latest_per_key(totals, _LEAGUE_DAY_KEY, "batch_id")

    state_table = LiveTable(
        spark,
        f"{output}/delivered_rows",
        feed.schema,
        lambda df: df.distinct(),
        _day_partitions,
    )
    schema = build_schema(*_LEAGUE_DAY_KEY, *_DAILY_COUNTS, "oldest_season")
    health_table = LiveTable(
        spark, f"{output}/download_health", schema, keep_latest, _year_partitions
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.distinct().join(
            state_table.read_before(batch_id, batch), _VERSION_KEY, "anti"
        )
        new_rows = state_table.append(deduplicated, batch_id, reduced=True)
        group_keys = ["league_id", F.col("fetched_at").cast("date").alias("fetch_date")]
        delivered_counts = batch.groupBy(*group_keys).agg(
            F.count("*").alias("n_delivered"), F.min("season").alias("oldest_season")
        )
        distinct_counts = new_rows.groupBy(*group_keys).agg(
            F.count("*").alias("n_distinct"),
            F.count_if("incomplete").alias("n_incomplete"),
        )
        previous_totals = keep_latest(
            health_table.read_before(batch_id, delivered_counts).join(
                delivered_counts, _LEAGUE_DAY_KEY, "left_semi"
            )
        )
        totals = (
            union_by_name([previous_totals, delivered_counts, distinct_counts])
            .groupBy(*_LEAGUE_DAY_KEY)
            .agg(
                *[F.sum(column).alias(column) for column in _DAILY_COUNTS],
                F.min("oldest_season").alias("oldest_season"),
            )
        )
        health_table.append(totals, batch_id, reduced=True)

    apply_batches(feed, f"{output}/checkpoints/download_health", process_batch)
    return health_table.read()
