"""Reference SQL for the shared derived tables.

The ``*_sql`` modules define the expected output of the corresponding jobs as DuckDB queries over
views named after the input tables. Tests compare the jobs against these queries, which are not
written to scale.
"""

from collections.abc import Iterable

from podiumcast.columns import (
    BOX_METRICS,
    DEFAULT_TOP_N,
    PLAYER_METRICS,
    SCORE_METRICS,
    TEAM_METRICS,
)


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


KEY = "league_id, season, player_id"
FINITE = "CASE WHEN isfinite(#) THEN # END AS #"
TARGET_SEASON = "(SELECT max(season) FROM award_votes)"


def players_sql(relation: str = "player_seasons") -> str:
    return f"""
        SELECT {KEY}, player_name, team_id, {render_each(FINITE, PLAYER_METRICS)}, fetched_at FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY fetched_at DESC) = 1"""


def votes_sql(relation: str = "award_votes") -> str:
    return f"""
        SELECT {KEY}, vote_points, vote_first FROM {relation}
        QUALIFY row_number() OVER (
            PARTITION BY {KEY}
            ORDER BY fetched_at DESC, vote_points DESC NULLS LAST, vote_first DESC NULLS LAST) = 1"""


def statistics_sql(players: str) -> str:
    """Build a single-row query with the median, mean and standard deviation of every metric."""
    imputed = "coalesce(#, #_median)"
    aggregates = f"""any_value(#_median) AS #_median, avg({imputed}) AS #_mean,
        CASE WHEN min(#) = max(#) THEN 0 ELSE stddev_pop({imputed}) END AS #_sd"""
    medians = render_each("median(#) OVER () AS #_median", PLAYER_METRICS)
    return f"SELECT {render_each(aggregates, PLAYER_METRICS)} FROM (SELECT *, {medians} FROM ({players}))"


def cleaned_sql(players: str, fitted_on: str) -> str:
    z_score = "CASE WHEN s.#_sd = 0 THEN 0 ELSE (coalesce(#, s.#_median) - s.#_mean) / s.#_sd END AS #"
    return f"""
        SELECT {KEY}, player_name, team_id, {render_each(z_score, PLAYER_METRICS)}
        FROM (SELECT *, (SELECT fit FROM ({statistics_sql(fitted_on)}) fit) AS s FROM ({players}))"""


def scored_sql(players: str, votes: str) -> str:
    """Build a query for players with votes, normalized metrics, and composite and box scores and ranks."""
    norm = """CASE WHEN max(#) OVER race = min(#) OVER race THEN 0
        ELSE (# - min(#) OVER race) / (max(#) OVER race - min(#) OVER race) END AS #_norm"""
    rank = "row_number() OVER (PARTITION BY league_id, season ORDER BY round(#, 9) DESC NULLS LAST, player_id)"
    return f"""
        WITH panel AS (
            SELECT p.*, coalesce(v.vote_points, 0) AS vote_points, coalesce(v.vote_first, 0) AS vote_first
            FROM ({players}) p LEFT JOIN ({votes}) v USING ({KEY})
        ), normed AS (
            SELECT *, {render_each(norm, SCORE_METRICS)} FROM panel WINDOW race AS (PARTITION BY league_id, season)
        ), scored AS (
            SELECT *, list_avg([{render_each("#_norm", SCORE_METRICS)}]) AS composite_score,
                list_avg([{render_each("#_norm", BOX_METRICS)}]) AS box_score
            FROM normed
        )
        SELECT *, {render_each(rank, ["composite_score"])}::INT AS score_rank,
            {render_each(rank, ["box_score"])}::INT AS box_rank
        FROM scored"""


PLAYERS = players_sql()
VOTES = votes_sql()
CLEANED_PLAYERS = cleaned_sql(PLAYERS, fitted_on=PLAYERS)
METRIC_VALUES = render_each(
    f"SELECT {KEY}, '#' AS metric, # AS x FROM ({PLAYERS})",
    PLAYER_METRICS,
    " UNION ALL ",
)

TEAMS = f"""
    SELECT league_id, season, team_id, {render_each(FINITE, TEAM_METRICS)} FROM team_seasons
    QUALIFY row_number() OVER (PARTITION BY league_id, season, team_id ORDER BY fetched_at DESC) = 1"""

PODIUM = f"""
    SELECT {KEY}, vote_points, 4 - row_number() OVER (
        PARTITION BY league_id, season ORDER BY vote_points DESC NULLS LAST, player_id)::INT AS mvp_class
    FROM ({VOTES}) QUALIFY mvp_class > 0"""

LABELS = f"""
    SELECT {KEY}, coalesce(mvp_class, 0) AS mvp_class
    FROM (SELECT DISTINCT {KEY} FROM player_seasons) LEFT JOIN ({PODIUM}) USING ({KEY})"""

RANKED_PLAYERS = f"""
    SELECT * FROM ({scored_sql(CLEANED_PLAYERS, VOTES)})
    LEFT JOIN ({TEAMS}) USING (league_id, season, team_id)
    JOIN ({LABELS}) USING ({KEY})"""

CONTENDERS = f"SELECT * FROM ({RANKED_PLAYERS}) WHERE score_rank <= {DEFAULT_TOP_N}"
