"""Reference SQL for the raw store and the download calendar."""

STORED_FILES = """
    SELECT league_id, folder, file_name, file_id, strlen(csv_text) AS n_bytes, sha256(csv_text) AS sha256
    FROM season_files WHERE csv_text IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_id, folder, file_name ORDER BY fetched_at DESC, file_id DESC) = 1"""

SEASON_CALENDAR = """
    SELECT league_id, feed, printf('%d-%02d', end_year - 1, end_year % 100) AS season, end_year
    FROM (
        SELECT *, unnest(generate_series(1997, if(feed = 'ballots', 2024, 2025)))::INT AS end_year
        FROM (SELECT DISTINCT league_id, unnest(['players', 'teams', 'ballots']) AS feed FROM season_files)
    )"""

MISSING_DOWNLOADS = f"""
    WITH attempts AS (
        SELECT league_id, folder AS feed, file_name, file_id AS id, csv_text IS NOT NULL AS ok
        FROM season_files WHERE folder IN ('players', 'teams')
        UNION ALL
        SELECT league_id, 'ballots', season || '.csv', page_id, http_status < 400 AND html IS NOT NULL
        FROM ballot_pages
    )
    SELECT c.league_id, c.feed, season, end_year, count(DISTINCT id) AS n_failed
    FROM ({SEASON_CALENDAR}) c
    LEFT JOIN attempts a ON a.league_id = c.league_id AND a.feed = c.feed AND file_name = season || '.csv'
    GROUP BY ALL HAVING count(*) FILTER (ok) = 0"""
