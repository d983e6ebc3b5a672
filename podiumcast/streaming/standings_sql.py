"""SQL equivalents of the streaming podiums and shortlists after all input is processed."""

from podiumcast.plans.inputs_sql import KEY, PLAYERS, PODIUM, VOTES, scored_sql

LIVE_PODIUM = f"SELECT {KEY}, mvp_class, vote_points FROM ({PODIUM})"

LIVE_BOARD = f"""
    SELECT {KEY}, player_name, composite_score, score_rank
    FROM ({scored_sql(PLAYERS, VOTES)}) WHERE score_rank <= 5"""
