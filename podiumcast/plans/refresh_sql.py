"""Reference SQL for the stored tables after an initial load and one incremental refresh."""

from podiumcast.plans.inputs_sql import (
    KEY,
    PLAYERS,
    TEAMS,
    VOTES,
    cleaned_sql,
    render_each,
    players_sql,
    scored_sql,
)

_IS_NEW = "fetched_at >= TIMESTAMP '2024-01-01'"

UPSERTED_PLAYERS = f"""
    SELECT {KEY}, player_name, team_id, gp, pts, reb, ast, fetched_at, merge_action
    FROM ({PLAYERS}) JOIN (
        SELECT {KEY}, CASE WHEN bool_and({_IS_NEW}) THEN 'inserted' WHEN bool_or({_IS_NEW}) THEN 'updated'
            ELSE 'kept' END AS merge_action
        FROM player_seasons GROUP BY {KEY}
    ) USING ({KEY})"""

REFRESHED_TEAMS = f"""
    SELECT *, season IN (SELECT season FROM team_seasons WHERE fetched_at >= TIMESTAMP '2025-01-01') AS rewritten
    FROM ({TEAMS})"""

_PRE_CUTOFF_PLAYERS = players_sql(f"(SELECT * FROM player_seasons WHERE NOT {_IS_NEW})")
_AFFECTED_RACES = render_each(
    f"SELECT league_id, season, true AS affected FROM # WHERE {_IS_NEW}",
    ["player_seasons", "team_seasons", "award_votes"],
    " UNION ",
)

REFRESHED_FEATURES = f"""
    SELECT {KEY}, pts, reb, ast, w_pct, vote_points, vote_first, composite_score,
        affected IS NOT NULL AS refreshed
    FROM ({scored_sql(cleaned_sql(PLAYERS, fitted_on=_PRE_CUTOFF_PLAYERS), VOTES)})
    LEFT JOIN ({TEAMS}) USING (league_id, season, team_id)
    LEFT JOIN ({_AFFECTED_RACES}) USING (league_id, season)"""
