"""The exported tables in plain SQL."""

from podiumcast.plans.inputs_sql import PLAYERS, TEAMS, VOTES, render_each

EXPORTED_DIRECTORY = f"""
    SELECT * REPLACE ({render_each("nullif(#, '') AS #", ["full_name", "first_name", "last_name"])})
    FROM player_directory"""

EXPORTED_VOTES = VOTES
EXPORTED_TEAMS = TEAMS
EXPORTED_PLAYERS = f"SELECT * EXCLUDE (fetched_at) FROM ({PLAYERS})"
