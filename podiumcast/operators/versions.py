"""Deduplicate repeated and corrected downloads to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.columns import (
    PLAYER_IDENTITY,
    PLAYER_KEY,
    PLAYER_METRICS,
    TEAM_KEY,
    TEAM_METRICS,
    VOTE_COUNTS,
)
from podiumcast.functions.numbers import finite
from podiumcast.operators.ranking import top_per_group


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Keep the first row per key, ordered by ``version_cols`` descending with nulls last."""
    order = [F.desc_nulls_last(column) for column in version_cols]
    # Keys are listed coarse to fine. Sorting by the most granular first short-circuits most comparisons.
    return top_per_group(df, keys[::-1], order, 1, "_newest").drop("_newest")


def keep_first_per_key(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Keep the first row per key in file or table order, and drop the ``position`` column."""
    return top_per_group(df, keys[::-1], [position], 1, "_first").drop(
        "_first", position
    )


def nullify_non_finite(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null in the ``metrics`` columns present in ``df``."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {metric: finite(metric) for metric in metrics if metric in existing_cols}
    )


def current_players(downloads: DataFrame, by_race: bool = False) -> DataFrame:
    """Return the latest record per player-season. Nulls are never filled from older versions.

    With ``by_race``, the output is sorted by race, so a downstream window over races avoids a sort.
    """
    return nullify_non_finite(
        keep_latest_per_key(
            downloads, PLAYER_KEY[::-1] if by_race else PLAYER_KEY, "fetched_at"
        ),
        PLAYER_METRICS,
    )


def current_teams(downloads: DataFrame) -> DataFrame:
    """Return the key and metric columns of the latest record per team-season."""
    teams = keep_latest_per_key(downloads, TEAM_KEY, "fetched_at").select(
        *TEAM_KEY, *TEAM_METRICS
    )
    return nullify_non_finite(teams, TEAM_METRICS)


def current_votes(counts: DataFrame) -> DataFrame:
    """Return the latest vote counts per player-season, breaking ties by the highest counts."""
    return keep_latest_per_key(counts, PLAYER_KEY, "fetched_at", *VOTE_COUNTS)


def as_player_versions(downloads: DataFrame) -> DataFrame:
    """Convert downloaded player rows to the schema of the stored current statistics table."""
    first_fetched_at = F.col("fetched_at").alias("first_fetched_at")
    players = downloads.select(
        *PLAYER_IDENTITY, *PLAYER_METRICS, first_fetched_at, "fetched_at"
    )
    return nullify_non_finite(players, PLAYER_METRICS)


def fold_player_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per key, along with the key's earliest fetch time.

    The merge is associative and idempotent, so batches can arrive out of order or be replayed.
    """
    value_cols = [
        name
        for name in versions.columns
        if name not in (*PLAYER_KEY, "first_fetched_at")
    ]
    merged = versions.groupBy(*PLAYER_KEY[::-1]).agg(
        F.max_by(F.struct(*value_cols), "fetched_at").alias("newest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    return merged.select(*PLAYER_KEY, "newest.*", "first_fetched_at").select(
        *versions.columns
    )
