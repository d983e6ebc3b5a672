"""Extract votes from stored awards pages, and report skipped pages and unmatched rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.columns import PLAYER_KEY, RACE_KEY, VOTE_COUNTS
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.names import near_names, resolve_by_roster, resolve_player_ids
from podiumcast.operators.ranking import top_per_group
from podiumcast.operators.versions import keep_first_per_key
from podiumcast.plans.inputs import read_name_lookup, read_player_records, read_votes
from podiumcast.scratch import materialize, output_folder
from podiumcast.sources.ballot_pages import (
    ballot_rows,
    ballot_tables,
    cell_text,
    header_columns,
    table_rows,
    prune_unused_cells,
)
from podiumcast.sources.sinks import quarantine_rows, write_csv
from podiumcast.sources.tables import Source, read_table

ROW_KEY = [*RACE_KEY, "row_no"]
_MAX_SUGGESTIONS = 3


def read_ballot_tables(spark: SparkSession, source: Source) -> DataFrame:
    return ballot_tables(read_table(spark, source, "ballot_pages"))


def _resolved_rows(spark: SparkSession, source: Source, lookup: DataFrame) -> DataFrame:
    return resolve_player_ids(
        materialize(ballot_rows(read_ballot_tables(spark, source))), lookup
    )


def unmatched_rows(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("player_id").isNull()).drop("player_id")


def matched_votes(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Return matched votes from the current pages, quarantining skipped pages and unmatched rows."""
    tables = materialize(prune_unused_cells(read_ballot_tables(spark, source)))
    skipped_pages = tables.filter(F.col("outcome") != "ok").select(
        *RACE_KEY, "page_id", "outcome"
    )
    quarantine_rows(
        skipped_pages, f"{output}/skipped_pages", "races have no usable ballot page"
    )
    resolved = materialize(
        resolve_player_ids(ballot_rows(tables), read_name_lookup(spark, source))
    )
    quarantine_rows(
        unmatched_rows(resolved),
        f"{output}/unmatched_ballots",
        "ballot rows match no name",
    )
    return resolved.filter(F.col("player_id").isNotNull()).select(
        *ROW_KEY, "player_id", *VOTE_COUNTS
    )


def extract_ballots(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse stored awards pages into the votes table, resolving printed names to player IDs."""
    output = output_folder(spark, output)
    return write_csv(matched_votes(spark, source, output), f"{output}/ballot_votes")


def resolved_ballot_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ballot row with its printed name and resolved player ID (null if unmatched)."""
    return _resolved_rows(spark, source, read_name_lookup(spark, source))


def ballot_table_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ballot table cell with its flattened header, including tables inside HTML comments."""
    tables = materialize(read_ballot_tables(spark, source))
    headers = header_columns(tables, *RACE_KEY, "in_comment")
    return lookup_join(table_rows(tables), headers, RACE_KEY, "inner").select(
        *ROW_KEY,
        "col_no",
        "header_text",
        cell_text(F.col("col_no")).alias("cell_text"),
        "in_comment",
    )


def ballot_page_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Report the parse outcome of each race's page and which columns were read."""
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    return read_ballot_tables(spark, source).select(
        *RACE_KEY,
        "page_id",
        "outcome",
        "player_col",
        "points_col",
        "first_col",
        n_rows.alias("n_rows"),
    )


def name_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lookup from printed name to player ID; ``n_players`` above 1 marks an ambiguous name."""
    return read_name_lookup(spark, source)


def unmatched_ballot_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ballot rows dropped because their name has no exact match in the player directory."""
    return unmatched_rows(resolved_ballot_rows(spark, source)).drop(
        "page_id", "fetched_at"
    )


def resolve_names_by_roster(spark: SparkSession, source: Source) -> DataFrame:
    """Match ballot names ignoring case and accents, preferring candidates on that season's roster.

    ``exact_player_id`` holds the exact-match result, to show which matches were recovered or corrected.
    """
    table_players = read_table(spark, source, "player_seasons")
    file_players = read_player_records(spark, source)
    roster = (
        table_players.select(*PLAYER_KEY)
        .union(file_players.select(*PLAYER_KEY))
        .distinct()
    )

    ballots = resolved_ballot_rows(spark, source).withColumnRenamed(
        "player_id", "exact_player_id"
    )
    resolved = resolve_by_roster(
        ballots, read_table(spark, source, "player_directory"), roster
    )
    return resolved.select(
        *ROW_KEY, "player_id", "n_candidates", "played", "exact_player_id"
    )


def suggest_name_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the three closest directory names within edit distance 2 of each unmatched ballot name."""
    lookup = materialize(
        read_name_lookup(spark, source).select("league_id", "full_name", "player_id")
    )
    name_key = ["league_id", "printed_name"]
    unmatched = unmatched_rows(_resolved_rows(spark, source, lookup))
    unmatched_names = (
        unmatched.filter(F.col("printed_name") != "").select(*name_key).distinct()
    )
    order = ["distance", "player_id", "full_name"]
    suggestions = top_per_group(
        near_names(unmatched_names, lookup),
        name_key,
        order,
        _MAX_SUGGESTIONS,
        "suggestion_no",
    )
    return suggestions.select(
        *name_key, "suggestion_no", "full_name", "player_id", "distance"
    )


def vote_source_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Report mismatches between a race's stored vote counts and its awards page, for review before a merge.

    A player present in only one source has null counts for the other.
    """
    matched = resolved_ballot_rows(spark, source).filter(F.col("player_id").isNotNull())
    sides = {
        "stored": read_votes(spark, source),
        "page": keep_first_per_key(matched, PLAYER_KEY, "row_no"),
    }
    stored_votes, page_votes = (
        votes.select(*PLAYER_KEY, F.struct(*VOTE_COUNTS).alias(side))
        for side, votes in sides.items()
    )
    joined = materialize(stored_votes.join(page_votes, PLAYER_KEY, "full"))
    race_counts = joined.groupBy(*RACE_KEY).agg(
        F.least(*map(F.count, sides)).alias("smaller_side")
    )
    shared_races = race_counts.filter(F.col("smaller_side") > 0).select(*RACE_KEY)
    mismatches = joined.filter(~F.col("stored").eqNullSafe(F.col("page")))
    return lookup_join(mismatches, shared_races, RACE_KEY, "left_semi").select(
        *PLAYER_KEY,
        *[
            F.col(side)[field].alias(f"{side}_{field}")
            for side in sides
            for field in VOTE_COUNTS
        ],
    )
