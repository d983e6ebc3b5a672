"""The shortlist and training set diagnostics in plain SQL."""

from podiumcast.columns import FEATURES
from podiumcast.plans.features_sql import TRAINING_SET
from podiumcast.plans.inputs_sql import (
    CONTENDERS,
    RANKED_PLAYERS,
    TARGET_SEASON,
    render_each,
)

SHORTLIST_RECALL = f"""
    WITH grid AS (
        SELECT *, unnest([1, 2, 3]) AS mvp_class
        FROM (SELECT *, unnest(range(3, 11))::INT AS top_n FROM (SELECT unnest(['composite', 'box']) AS scoring))
    )
    SELECT scoring, top_n, mvp_class, count(player_id) AS n_players,
        count(*) FILTER (if(scoring = 'box', box_rank, score_rank) <= top_n) AS n_shortlisted,
        n_shortlisted / nullif(n_players, 0) AS recall
    FROM grid LEFT JOIN ({RANKED_PLAYERS}) USING (mvp_class) GROUP BY scoring, top_n, mvp_class"""

BASELINE_ACCURACY = f"""
    WITH winners AS (
        SELECT *, lag(player_id) OVER (PARTITION BY league_id ORDER BY season) AS previous
        FROM ({RANKED_PLAYERS}) WHERE mvp_class = 3
    ), picks AS (
        SELECT season, unnest(['composite', 'box', 'last_winner']) AS baseline,
            unnest([score_rank = 1, box_rank = 1, previous = player_id]) AS hit
        FROM winners
    )
    SELECT baseline, season, count(*) AS n_races, count(*) FILTER (hit) AS n_hits, n_hits / n_races AS accuracy
    FROM picks GROUP BY baseline, season"""

CLASS_BALANCE = f"""
    SELECT target_season, top_n, count(player_id) AS n_rows,
        count(*) FILTER (mvp_class = 0) AS n_out, count(*) FILTER (mvp_class = 1) AS n_third,
        count(*) FILTER (mvp_class = 2) AS n_runner_up, count(*) FILTER (mvp_class = 3) AS n_winner,
        count(DISTINCT mvp_class) = 4 AS all_classes_seen
    FROM (SELECT DISTINCT season AS target_season, unnest(range(3, 11))::INT AS top_n FROM award_votes)
    LEFT JOIN ({RANKED_PLAYERS}) ON season < target_season AND score_rank <= top_n
    GROUP BY target_season, top_n"""

_CORRELATION = """
    SELECT '#' AS feature, count(*) AS n_rows,
        CASE WHEN min(#) < max(#) AND min(mvp_class) < max(mvp_class) THEN corr(#, mvp_class) END AS correlation,
        '#' LIKE 'vote%' OR '#' = 'composite_score' AS from_votes
    FROM training WHERE # IS NOT NULL"""

LABEL_CORRELATIONS = f"""
    WITH training AS MATERIALIZED ({TRAINING_SET}) {render_each(_CORRELATION, FEATURES, " UNION ALL ")}"""

_DRIFT = """
    SELECT '#' AS feature, avg(#) FILTER (trained) AS training_mean, avg(#) FILTER (scored) AS target_mean,
        CASE WHEN count(DISTINCT #) FILTER (trained) > 1
            THEN (target_mean - training_mean) / stddev_pop(#) FILTER (trained) END AS shift,
        avg((# IS NULL)::INT) FILTER (trained) AS training_missing,
        avg((# IS NULL)::INT) FILTER (scored) AS target_missing
    FROM board"""

FEATURE_DRIFT = f"""
    WITH board AS MATERIALIZED (
        SELECT *, season < {TARGET_SEASON} AS trained, season = {TARGET_SEASON} AS scored FROM ({CONTENDERS})
    ) {render_each(_DRIFT, FEATURES, " UNION ALL ")}"""
