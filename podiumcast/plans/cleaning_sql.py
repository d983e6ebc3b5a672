"""SQL implementations of the cleaning jobs for the typed input tables."""

from podiumcast.columns import PLAYER_METRICS
from podiumcast.plans.inputs_sql import (
    CLEANED_PLAYERS,
    KEY,
    METRIC_VALUES,
    PLAYERS,
    TEAMS,
    render_each,
)

PROCESSED_PLAYERS = CLEANED_PLAYERS
PROCESSED_TEAMS = TEAMS

_STATISTICS = """
    any_value(middle) AS median_value, avg(coalesce(x, middle)) AS mean_value,
    CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(coalesce(x, middle)) END AS sd_value"""

SCALING_STATISTICS = f"""
    SELECT metric, count(*) AS n_rows, count(*) - count(x) AS n_missing, {_STATISTICS}
    FROM (SELECT *, median(x) OVER (PARTITION BY metric) AS middle FROM ({METRIC_VALUES}))
    GROUP BY metric"""

IMPUTED_PLAYERS = f"""
    SELECT {KEY}, {render_each("coalesce(p.#, median(p.#) OVER ()) AS #", PLAYER_METRICS)},
        {render_each("(p.# IS NULL AND count(p.#) OVER () > 0)::INT", PLAYER_METRICS, " + ")} AS n_imputed
    FROM ({PLAYERS}) p"""

POINT_IN_TIME_PLAYERS = f"""
    WITH long AS ({METRIC_VALUES}), known AS (
        SELECT s.season, metric, x
        FROM (SELECT DISTINCT season FROM long) s JOIN long ON long.season <= s.season
    ), fitted AS (
        SELECT season, metric, {_STATISTICS}
        FROM known JOIN (SELECT season, metric, median(x) AS middle FROM known GROUP BY ALL) USING (season, metric)
        GROUP BY season, metric
    ), scaled AS (
        SELECT {KEY}, metric,
            CASE WHEN sd_value = 0 THEN 0 ELSE (coalesce(x, median_value) - mean_value) / sd_value END AS z
        FROM long JOIN fitted USING (season, metric)
    )
    SELECT {KEY}, {render_each("max(z) FILTER (metric = '#') AS #", PLAYER_METRICS)} FROM scaled GROUP BY {KEY}"""
