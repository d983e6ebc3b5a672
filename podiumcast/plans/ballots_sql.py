"""SQL implementation of the player name lookup."""

NAME_LOOKUP = """
    SELECT league_id, full_name, arg_max(player_id, entry_id) AS player_id,
        count(*) AS n_entries, count(DISTINCT player_id) AS n_players
    FROM player_directory WHERE full_name <> '' GROUP BY league_id, full_name"""
