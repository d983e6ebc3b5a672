"""SQL implementations of the contender shortlists."""

from podiumcast.plans.inputs_sql import (
    CONTENDERS,
    KEY,
    RANKED_PLAYERS,
    cleaned_sql,
    players_sql,
    scored_sql,
    votes_sql,
)

CONTENDER_BOARD = f"SELECT {KEY}, player_name, composite_score, score_rank, mvp_class FROM ({CONTENDERS})"

VOTE_FREE_BOARD = f"""
    SELECT {KEY}, player_name, box_score, box_rank, mvp_class, score_rank <= 5 AS on_board
    FROM ({RANKED_PLAYERS}) WHERE box_rank <= 5"""

BALLOT_SEASONS = """
    SELECT league_id, season, row_number() OVER (PARTITION BY league_id ORDER BY season)::INT AS season_no,
        season = max(season) OVER (PARTITION BY league_id) AS is_default,
        count(DISTINCT player_id) AS n_players
    FROM award_votes GROUP BY league_id, season"""

BOARD_RESPONSES = f"""
    WITH asked AS (
        SELECT DISTINCT request_id, league_id, coalesce(r.top_n, 5) AS top_n,
            coalesce(r.season, (SELECT max(v.season) FROM award_votes v WHERE v.league_id = r.league_id)) AS season
        FROM board_requests r
    )
    SELECT request_id, score_rank, {KEY}, player_name, composite_score
    FROM asked SEMI JOIN award_votes USING (league_id, season) JOIN ({RANKED_PLAYERS}) USING (league_id, season)
    WHERE top_n BETWEEN 3 AND 10 AND score_rank <= top_n"""

_PRE_CUTOFF_TEMPLATE = "(SELECT * FROM {} WHERE fetched_at < TIMESTAMP '2024-01-01')"
_PRE_CUTOFF_PLAYERS = players_sql(_PRE_CUTOFF_TEMPLATE.format("player_seasons"))
_PRE_CUTOFF_RANKS = scored_sql(
    cleaned_sql(_PRE_CUTOFF_PLAYERS, _PRE_CUTOFF_PLAYERS),
    votes_sql(_PRE_CUTOFF_TEMPLATE.format("award_votes")),
)

SHORTLIST_CHANGES = f"""
    SELECT {KEY}, old_rank, new_rank,
        CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS movement
    FROM (SELECT {KEY}, score_rank AS old_rank FROM ({_PRE_CUTOFF_RANKS}) WHERE score_rank <= 5)
    FULL JOIN (SELECT {KEY}, score_rank AS new_rank FROM ({CONTENDERS})) USING ({KEY})
    WHERE old_rank IS DISTINCT FROM new_rank"""
