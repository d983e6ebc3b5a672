"""Table exports for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from podiumcast.columns import PLAYER_IDENTITY, PLAYER_KEY, PLAYER_METRICS, VOTE_COUNTS
from podiumcast.plans.inputs import read_players, read_teams, read_votes
from podiumcast.scratch import output_folder
from podiumcast.sources.partitioned_table import PartitionedTable
from podiumcast.sources.sinks import write_csv
from podiumcast.sources.tables import Source, read_table


def csv_round_trip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the player directory to CSV and return the data as read back.

    Names and IDs are preserved exactly. Empty strings are written as nulls, since most other
    CSV readers cannot distinguish the two.
    """
    directory = read_table(spark, source, "player_directory").replace("", None)
    return write_csv(directory, f"{output_folder(spark, output)}/player_directory")


def export_votes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the current vote counts to CSV and return the data as read back."""
    votes = read_votes(spark, source).select(*PLAYER_KEY, *VOTE_COUNTS)
    return write_csv(votes, f"{output_folder(spark, output)}/vote_counts")


def export_teams(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the current team records to CSV and return the data as read back."""
    return write_csv(
        read_teams(spark, source), f"{output_folder(spark, output)}/team_figures"
    )


def export_players_by_season(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the current player rows partitioned by season, overwriting only the races in the input."""
    players = read_players(spark, source).select(*PLAYER_IDENTITY, *PLAYER_METRICS)
    table = PartitionedTable(
        spark, f"{output_folder(spark, output)}/players_by_season", players.schema
    )
    table.replace_races(players, races=read_table(spark, source, "player_seasons"))
    return table.read()
