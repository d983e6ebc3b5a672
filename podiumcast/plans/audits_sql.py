"""SQL implementations of the data quality reports."""

from podiumcast.columns import PLAYER_METRICS
from podiumcast.plans.inputs_sql import (
    KEY,
    METRIC_VALUES,
    PLAYERS,
    PODIUM,
    TEAMS,
    VOTES,
    render_each,
)

_PCT_METRICS = [metric for metric in PLAYER_METRICS if metric.endswith("_pct")]
_RULES = {
    "bad_season": "season NOT IN (SELECT printf('%04d-%02d', y, (y + 1) % 100) FROM range(10000) years(y))",
    "no_name": "player_name IS NULL OR replace(player_name, ' ', '') = ''",
    "no_team": "team_id IS NULL",
    "unknown_team": """team_id IS NOT NULL AND NOT EXISTS (
        FROM team_seasons t WHERE t.league_id = p.league_id AND t.team_id = p.team_id)""",
    "no_metrics": render_each("# IS NULL", PLAYER_METRICS, " AND "),
    "not_finite": render_each("NOT isfinite(#)", PLAYER_METRICS, " OR "),
    "negative": render_each("isfinite(#) AND # < 0", PLAYER_METRICS, " OR "),
    "share_above_one": render_each("isfinite(#) AND # > 1", _PCT_METRICS, " OR "),
}

RULE_VIOLATIONS = " UNION ".join(
    f"SELECT {KEY}, fetched_at, '{name}' AS rule_name FROM player_seasons p WHERE {predicate}"
    for name, predicate in _RULES.items()
)

_DUPLICATE_KEYS_TEMPLATE = """
    SELECT '{0}' AS source_table, league_id, season, {1} AS entity_id,
        count(*) AS n_rows, count(DISTINCT whole_row) AS n_versions
    FROM {0} whole_row WHERE league_id IS NOT NULL AND season IS NOT NULL AND {1} IS NOT NULL
    GROUP BY league_id, season, {1} HAVING count(*) > 1"""

DUPLICATE_KEYS = " UNION ALL ".join(
    _DUPLICATE_KEYS_TEMPLATE.format(
        table, "team_id" if table == "team_seasons" else "player_id"
    )
    for table in ("player_seasons", "team_seasons", "award_votes", "manual_podium")
)

JOIN_COVERAGE = f"""
    WITH p AS ({PLAYERS}), t AS ({TEAMS}), v AS ({VOTES}), findings AS (
        SELECT league_id, season, 'n_players' AS finding FROM p
        UNION ALL SELECT league_id, season, 'n_teams' FROM t
        UNION ALL SELECT league_id, season, 'n_votes' FROM v
        UNION ALL SELECT league_id, season, 'players_without_team'
            FROM p ANTI JOIN t USING (league_id, season, team_id)
        UNION ALL SELECT league_id, season, 'teams_without_players'
            FROM t ANTI JOIN p USING (league_id, season, team_id)
        UNION ALL SELECT league_id, season, 'votes_without_player' FROM v ANTI JOIN p USING ({KEY})
        UNION ALL SELECT league_id, season, 'podium_without_player' FROM ({PODIUM}) ANTI JOIN p USING ({KEY})
    )
    SELECT league_id, season,
        count(*) FILTER (finding = 'n_players') AS n_players,
        count(*) FILTER (finding = 'players_without_team') AS players_without_team,
        count(*) FILTER (finding = 'teams_without_players') AS teams_without_players,
        count(*) FILTER (finding = 'n_votes') AS n_votes,
        count(*) FILTER (finding = 'votes_without_player') AS votes_without_player,
        count(*) FILTER (finding = 'podium_without_player') AS podium_without_player
    FROM findings GROUP BY league_id, season"""

BALLOT_COMPLETENESS = f"""
    SELECT *, median(total_first) OVER (PARTITION BY league_id) AS usual_first,
        total_first < usual_first / 2 AS suspect
    FROM (
        SELECT league_id, season, count(*) AS n_players,
            coalesce(sum(vote_points), 0)::BIGINT AS total_points,
            coalesce(sum(vote_first), 0)::BIGINT AS total_first
        FROM ({VOTES}) GROUP BY league_id, season
    )"""

METRIC_PROFILE = f"""
    SELECT season, metric, count(*) AS n_rows, count(*) - count(x) AS n_missing,
        count(DISTINCT league_id) - count(DISTINCT league_id) FILTER (x IS NOT NULL) AS n_leagues_without,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value
    FROM ({METRIC_VALUES}) GROUP BY season, metric"""
