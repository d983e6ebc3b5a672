"""SQL implementations of the award history jobs."""

from podiumcast.plans.inputs_sql import KEY, PODIUM, RANKED_PLAYERS, VOTES

PRIOR_SEASONS = f"""
    WITH seasons AS MATERIALIZED ({RANKED_PLAYERS})
    SELECT now.league_id, now.season, now.player_id, max(past.season) AS prev_season,
        arg_max(past.composite_score, past.season) AS prev_score,
        arg_max(past.vote_points, past.season) AS prev_vote_points,
        arg_max(past.mvp_class, past.season) AS prev_class,
        count(past.season) AS earlier_seasons,
        count(*) FILTER (past.mvp_class > 0) AS earlier_podiums,
        count(*) FILTER (past.mvp_class = 3) AS earlier_wins
    FROM seasons now LEFT JOIN seasons past
        ON past.league_id = now.league_id AND past.player_id = now.player_id AND past.season < now.season
    GROUP BY now.league_id, now.season, now.player_id"""

CAREER_AWARDS = f"""
    WITH ballots AS (
        SELECT {KEY}, coalesce(v.vote_points, 0) AS points, mvp_class,
            sum(v.vote_points) OVER (PARTITION BY league_id, season) AS race_points
        FROM ({VOTES}) v LEFT JOIN ({PODIUM}) USING ({KEY})
    )
    SELECT player_id, count(*) AS n_ballots, count(DISTINCT league_id) AS n_leagues,
        min(season) AS first_season, max(season) AS last_season, sum(points)::BIGINT AS total_points,
        count(mvp_class) AS n_podiums, count(*) FILTER (mvp_class = 3) AS n_wins,
        sum(CASE WHEN race_points <> 0 THEN points / race_points ELSE 0 END) AS award_share
    FROM ballots GROUP BY player_id"""

RACE_MARGINS = f"""
    SELECT league_id, season, player_id AS winner_id, lead(player_id) OVER finish AS runner_up_id,
        vote_points - lead(vote_points) OVER finish AS lead,
        vote_points / nullif(sum(vote_points) OVER race, 0) AS points_share,
        vote_first / nullif(sum(vote_first) OVER race, 0) AS first_place_share
    FROM ({VOTES})
    WINDOW race AS (PARTITION BY league_id, season),
        finish AS (PARTITION BY league_id, season ORDER BY vote_points DESC NULLS LAST, player_id)
    QUALIFY row_number() OVER finish = 1"""
