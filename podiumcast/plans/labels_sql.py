"""Reference SQL for the label tables and class maps."""

from podiumcast.plans.inputs_sql import KEY, LABELS, PODIUM

PODIUM_LABELS = f"SELECT {KEY}, mvp_class FROM ({PODIUM})"
FULL_LABELS = LABELS

_TYPED_PODIUM = f"""
    SELECT {KEY}, max(mvp_class) AS mvp_class FROM manual_podium
    WHERE season IS NOT NULL AND player_id IS NOT NULL AND mvp_class IS NOT NULL GROUP BY {KEY}"""

MANUAL_LABELS = f"""
    SELECT {KEY}, coalesce(mvp_class, 0) AS mvp_class
    FROM (SELECT DISTINCT {KEY} FROM player_seasons) LEFT JOIN ({_TYPED_PODIUM}) USING ({KEY})"""

RECONCILED_LABELS = f"""
    SELECT {KEY}, a.mvp_class AS auto_class, m.mvp_class AS manual_class,
        CASE WHEN a.mvp_class = m.mvp_class THEN 'agree' WHEN a.mvp_class <> m.mvp_class THEN 'differ'
            WHEN m.mvp_class IS NULL THEN 'auto_only' ELSE 'manual_only' END AS verdict
    FROM ({PODIUM}) a FULL JOIN ({_TYPED_PODIUM}) m USING ({KEY})"""

CLASS_MAP_ENTRIES = """
    WITH objects AS (
        SELECT map_name, CASE WHEN json_valid(json_text) THEN json_text ELSE '[]' END AS body FROM class_maps
    ), texts AS (
        SELECT map_name, unnest(json_keys(body)) AS class_text,
            unnest(json_extract(body, '$.*'))::VARCHAR AS code_text,
            generate_subscripts(json_keys(body), 1) AS place
        FROM objects WHERE json_type(body) = 'OBJECT'
    ), entries AS (
        SELECT map_name, place,
            CASE WHEN class_text SIMILAR TO '-?[0-9]+' THEN TRY_CAST(class_text AS INT) END AS mvp_class,
            CASE WHEN code_text SIMILAR TO '-?[0-9]+' THEN TRY_CAST(code_text AS INT) END AS mvp_enc
        FROM texts
    )
    SELECT map_name, mvp_class, mvp_enc,
        arg_max(mvp_class, place) OVER (PARTITION BY map_name, mvp_enc) AS decoded_class
    FROM entries
    WHERE map_name IN (
        SELECT map_name FROM entries GROUP BY map_name
        HAVING count(DISTINCT mvp_class) = count(*) AND count(mvp_enc) = count(*)
    )"""

ENCODED_LABELS = f"""
    SELECT {KEY}, mvp_class, mvp_enc FROM ({MANUAL_LABELS})
    LEFT JOIN (SELECT * FROM ({CLASS_MAP_ENTRIES}) WHERE map_name = 'winner_first') USING (mvp_class)"""
