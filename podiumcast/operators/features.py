"""Join players to teams and votes, and score them within their race.

With ``by_race``, an operator expects inputs that are co-partitioned by race and does not shuffle.
"""

import logging
from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.columns import (
    BOX_METRICS,
    PLAYER_KEY,
    RACE_KEY,
    SCORE_METRICS,
    TEAM_KEY,
    VOTE_COUNTS,
)
from podiumcast.operators.joins import has_hot_key, joining_in_place, lookup_join
from podiumcast.operators.versions import current_players
from podiumcast.scratch import materialize
from podiumcast.sizing import is_small

log = logging.getLogger(__name__)

_PLAYERS_PER_PARTITION = 250_000


def join_team_stats(
    players: DataFrame, teams: DataFrame, by_race: bool = False
) -> DataFrame:
    """Left join each player to their team's season record. Unmatched players get nulls."""
    team_cols = [name for name in teams.columns if name not in TEAM_KEY]
    if by_race:
        joined_df = players.join(teams.hint("shuffle_hash"), TEAM_KEY, "left")
    else:
        joined_df = lookup_join(players, teams, TEAM_KEY)
    return joined_df.select(*players.columns, *team_cols)


def add_default_votes(players: DataFrame) -> DataFrame:
    return players.withColumns({name: F.lit(0).cast("bigint") for name in VOTE_COUNTS})


def join_votes(
    players: DataFrame, votes: DataFrame | None, by_race: bool = False
) -> DataFrame:
    """Add both vote counts, defaulting to 0 for unmatched players or when ``votes`` is None."""
    if votes is None:
        log.warning("There is no votes table, so every vote count is 0")
        return add_default_votes(players)
    counts_df = votes.select(*PLAYER_KEY, *VOTE_COUNTS)
    joined_df = players.join(
        counts_df.hint("shuffle_hash") if by_race else counts_df, PLAYER_KEY, "left"
    )
    return joined_df.fillna(0, VOTE_COUNTS)


def _min_max_aggregates(metrics: Sequence[str]) -> dict[str, Column]:
    return {
        f"{metric}_{bound}": F.expr(f"{bound}(double({metric}))")
        for metric in metrics
        for bound in ("min", "max")
    }


def _with_race_aggregates(
    df: DataFrame, aggs: Mapping[str, Column], by_race: bool = False
) -> DataFrame:
    if by_race:
        return df.withColumns(
            {
                name: agg.over(Window.partitionBy(*RACE_KEY))
                for name, agg in aggs.items()
            }
        )
    return lookup_join(
        df,
        df.groupBy(*RACE_KEY).agg(*[agg.alias(name) for name, agg in aggs.items()]),
        RACE_KEY,
    )


def minmax_by_season(
    df: DataFrame, metrics: Sequence[str] = tuple(SCORE_METRICS), by_race: bool = False
) -> DataFrame:
    """Add ``<metric>_norm``, the metric min-max scaled within its race.

    If a metric is constant within a race, every row gets 0, including nulls. Otherwise nulls are preserved.
    Unless ``by_race`` is set, the ranges come from a grouped aggregate, so no task processes a whole race.
    No shuffle is needed if the input already has the ``<metric>_min`` and ``<metric>_max`` columns.
    """
    range_aggs = _min_max_aggregates(metrics)
    norm_template = """CASE WHEN {0}_max = {0}_min THEN 0
        ELSE try_divide({0} - {0}_min, {0}_max - {0}_min) END AS {0}_norm"""
    with_ranges_df = (
        df
        if range_aggs.keys() <= set(df.columns)
        else _with_race_aggregates(df, range_aggs, by_race)
    )
    return with_ranges_df.selectExpr(
        *df.drop(*range_aggs).columns, *map(norm_template.format, metrics)
    )


def composite_score(metrics: Sequence[str] = tuple(SCORE_METRICS)) -> Column:
    """Return the mean of the non-null normalised metrics, or null if all are null."""
    sum_expr = " + ".join(f"coalesce({metric}_norm, 0)" for metric in metrics)
    count_expr = " + ".join(f"int({metric}_norm IS NOT NULL)" for metric in metrics)
    return F.expr(f"try_divide({sum_expr}, {count_expr})")


def score_races(
    df: DataFrame, metrics: Sequence[str] = tuple(SCORE_METRICS), by_race: bool = False
) -> DataFrame:
    """Add a normalised column for each of the ``metrics`` in ``df``, and their mean as ``composite_score``."""
    present_metrics = [metric for metric in metrics if metric in df.columns]
    if not present_metrics:
        raise ValueError(
            f"None of the score's metrics is in the input: {', '.join(metrics)}."
        )
    return minmax_by_season(df, present_metrics, by_race).withColumn(
        "composite_score", composite_score(present_metrics)
    )


def split_races_by_size(
    players: DataFrame, *others: DataFrame | None
) -> tuple[list, list]:
    """Split each table into the races that fit in one task, co-partitioned by race, and the remaining rows."""
    spark = players.sparkSession
    dfs = (players, *others)
    # Handle null keys separately: a window would group them as a race, whereas a join never matches them.
    is_hot_or_null = (
        has_hot_key(players, RACE_KEY)
        | F.col("league_id").isNull()
        | F.col("season").isNull()
    )
    # With fewer partitions than spark.sql.shuffle.partitions, a join would reshuffle on its own join keys.
    n_partitions = max(
        ceil(players.count() / _PLAYERS_PER_PARTITION),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    copartitioned_dfs = [
        df and df.filter(~is_hot_or_null).repartition(n_partitions, *RACE_KEY)
        for df in dfs
    ]
    return copartitioned_dfs, [df and df.filter(is_hot_or_null) for df in dfs]


def materialize_panel(downloads: DataFrame, votes: DataFrame) -> DataFrame:
    """Join the current player records in ``downloads`` to ``votes`` and materialize the result for reuse.

    Large tables are shuffled and sorted once, by race. Their rows then also include per-race metric ranges,
    so scoring needs no second shuffle. Call :func:`extend_ranges_with_fills` after imputing nulls.
    """

    def build_panel(
        downloads: DataFrame, votes: DataFrame, by_race: bool = False
    ) -> DataFrame:
        return join_votes(
            current_players(downloads, by_race).drop("fetched_at"), votes, by_race
        )

    if is_small(downloads):
        return materialize(build_panel(downloads, votes))
    box_metrics = [metric for metric in BOX_METRICS if metric in downloads.columns]
    null_flags = {
        f"{metric}_gaps": F.bool_or(F.col(metric).isNull()) for metric in box_metrics
    }
    aggs = {**_min_max_aggregates([*box_metrics, *VOTE_COUNTS]), **null_flags}
    copartitioned_dfs, skewed_dfs = split_races_by_size(downloads, votes)
    large_races_df = _with_race_aggregates(materialize(build_panel(*skewed_dfs)), aggs)
    panel = _with_race_aggregates(
        build_panel(*copartitioned_dfs, by_race=True), aggs, by_race=True
    )
    with joining_in_place(downloads.sparkSession):
        return materialize(panel.unionByName(large_races_df))


def extend_ranges_with_fills(
    panel: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Extend the panel's min/max ranges to include each metric's fill value in races where it had nulls."""
    null_flag_cols = {
        metric: f"{metric}_gaps"
        for metric in fill_values
        if f"{metric}_gaps" in panel.columns
    }
    extended_bounds = {
        f"{metric}_{bound}": bound_fn(
            f"{metric}_{bound}", F.when(F.col(flag_col), F.lit(fill_values[metric]))
        )
        for metric, flag_col in null_flag_cols.items()
        for bound, bound_fn in (("min", F.least), ("max", F.greatest))
    }
    return panel.withColumns(extended_bounds).drop(*null_flag_cols.values())


def assemble_features(
    players: DataFrame, teams: DataFrame, votes: DataFrame | None
) -> DataFrame:
    """Add team records, votes, normalised metrics and the composite score to cleaned players.

    Large tables are shuffled once, by race, for both joins and the normalisation. Only races too large for
    one task are shuffled at each step. ``players`` is read several times and should be materialized.
    """

    def join_and_score(
        players: DataFrame, teams: DataFrame, votes: DataFrame | None
    ) -> DataFrame:
        return score_races(
            materialize(join_votes(join_team_stats(players, teams), votes))
        )

    if is_small(players):
        return join_and_score(players, teams, votes)
    (players, teams, votes), skewed_dfs = split_races_by_size(players, teams, votes)
    large_races_df = join_and_score(*skewed_dfs)
    joined_df = join_votes(
        join_team_stats(players, teams, by_race=True), votes, by_race=True
    )
    with joining_in_place(players.sparkSession):
        return materialize(
            score_races(joined_df, by_race=True).unionByName(large_races_df)
        )
