"""SQL equivalents of the streaming statistics tables after all input is processed."""

from podiumcast.plans.inputs_sql import FINITE, KEY, PLAYERS, render_each

CURRENT_PLAYERS = f"""
    SELECT {KEY}, player_name, team_id, gp, pts, reb, ast, first_fetched_at, fetched_at
    FROM ({PLAYERS})
    JOIN (SELECT {KEY}, min(fetched_at) AS first_fetched_at FROM player_seasons GROUP BY {KEY}) USING ({KEY})"""

PLAYER_TEAM_PAIRS = f"""
    SELECT DISTINCT {KEY}, p.fetched_at AS player_fetched_at, t.fetched_at AS team_fetched_at, team_id,
        {render_each(FINITE, ["pts", "w", "w_pct"])}
    FROM player_seasons p JOIN team_seasons t USING (league_id, season, team_id)
    WHERE t.fetched_at BETWEEN p.fetched_at AND p.fetched_at + INTERVAL 3600 SECOND"""

DOWNLOAD_HEALTH = """
    SELECT league_id, fetched_at::DATE AS fetch_date, count(*) AS n_delivered,
        count(DISTINCT (player_id, season, fetched_at)) AS n_distinct,
        count(DISTINCT (player_id, season, fetched_at))
            FILTER ((isfinite(pts) AND isfinite(reb) AND isfinite(ast)) IS NOT TRUE) AS n_incomplete,
        min(season) AS oldest_season
    FROM player_seasons GROUP BY league_id, fetch_date"""
