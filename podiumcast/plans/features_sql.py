"""The feature table and the training set in plain SQL."""

from podiumcast.columns import FEATURES, SCORE_COLUMNS
from podiumcast.plans.inputs_sql import (
    CLEANED_PLAYERS,
    CONTENDERS,
    KEY,
    PLAYERS,
    RANKED_PLAYERS,
    TARGET_SEASON,
    TEAMS,
    VOTES,
    render_each,
    scored_sql,
)

FEATURE_TABLE = f"SELECT {KEY}, player_name, team_id, {render_each('#', FEATURES)} FROM ({RANKED_PLAYERS})"

FEATURE_TABLE_WITHOUT_VOTES = f"""
    SELECT {KEY}, player_name, team_id, {render_each("#", FEATURES)}
    FROM ({scored_sql(CLEANED_PLAYERS, "SELECT * FROM award_votes WHERE false")})
    LEFT JOIN ({TEAMS}) USING (league_id, season, team_id)"""

UNIMPUTED_SCORES = f"SELECT {KEY}, {render_each('#', SCORE_COLUMNS)} FROM ({scored_sql(PLAYERS, VOTES)})"

TRAINING_SET = f"""
    SELECT {KEY}, mvp_class, {render_each("#", FEATURES)} FROM ({CONTENDERS}) WHERE season < {TARGET_SEASON}"""
