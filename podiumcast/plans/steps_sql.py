"""Plain SQL versions of the intermediate steps on typed rows."""

from podiumcast.columns import FEATURES, SCORE_METRICS, TEAM_METRICS
from podiumcast.plans.inputs_sql import (
    CLEANED_PLAYERS,
    CONTENDERS,
    KEY,
    LABELS,
    PLAYERS,
    RANKED_PLAYERS,
    TARGET_SEASON,
    TEAMS,
    render_each,
)
from podiumcast.plans.labels_sql import CLASS_MAP_ENTRIES

DELIVERED_PLAYERS = f"SELECT * EXCLUDE (fetched_at) FROM ({PLAYERS})"
STANDARDIZED_BOX_SCORES = f"SELECT {KEY}, pts, reb, ast FROM ({CLEANED_PLAYERS})"
PLAYERS_WITH_TEAMS = f"SELECT {KEY}, player_name, team_id, {render_each('#', TEAM_METRICS)} FROM ({RANKED_PLAYERS})"
PLAYERS_WITH_VOTES = f"SELECT {KEY}, vote_points, vote_first FROM ({RANKED_PLAYERS})"
PLAYER_NORMS = (
    f"SELECT {KEY}, {render_each('#_norm', SCORE_METRICS)} FROM ({RANKED_PLAYERS})"
)
PLAYER_SCORES = f"SELECT {KEY}, composite_score, box_score FROM ({RANKED_PLAYERS})"
LABELLED_SCORES = (
    f"SELECT {KEY}, composite_score, box_score, mvp_class FROM ({RANKED_PLAYERS})"
)
PLAYER_LABELS = LABELS
EARLIER_LABELS = f"SELECT * FROM ({LABELS}) WHERE season < {TARGET_SEASON}"
TARGET_SEASON_PLAYERS = (
    f"SELECT * FROM ({DELIVERED_PLAYERS}) WHERE season = {TARGET_SEASON}"
)
SCORING_MATRIX = f"SELECT {KEY}, {render_each('#', FEATURES)} FROM ({CONTENDERS}) WHERE season = {TARGET_SEASON}"

PRE_VOTE_PLAYERS = f"""
    SELECT {KEY}, pts, reb, ast, 0::BIGINT AS vote_points, 0::BIGINT AS vote_first FROM ({PLAYERS})"""

TEAM_WIN_PERCENTAGES = f"""
    SELECT league_id, season, team_id, w_pct, printf('%.1f%%', w_pct * 100) AS w_pct_text FROM ({TEAMS})"""

LONGEST_SHORTLISTS = f"""
    SELECT {KEY}, player_name, composite_score, score_rank FROM ({RANKED_PLAYERS}) WHERE score_rank <= 10"""

CLASS_SIZES_BY_MAP = f"""
    WITH sizes AS MATERIALIZED (SELECT mvp_class, count(*) AS n FROM ({LABELS}) GROUP BY mvp_class)
    SELECT mvp_class, map_name, mvp_enc, decoded_class, coalesce(n, 0) AS n_players
    FROM ({CLASS_MAP_ENTRIES}) LEFT JOIN sizes USING (mvp_class)"""
