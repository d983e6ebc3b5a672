"""Refresh stored tables incrementally.

Each job runs an initial load if its table does not exist yet, and then applies new data. Jobs are
idempotent and can be rerun after an interruption at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast import filesystem
from podiumcast.columns import (
    BOX_METRICS,
    FEATURES,
    PLAYER_IDENTITY,
    PLAYER_KEY,
    PLAYER_METRICS,
    RACE_KEY,
    VOTE_COUNTS,
    build_schema,
)
from podiumcast.operators.features import assemble_features
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.scaling import Scaling, scaling_statistics
from podiumcast.operators.selection import fetched_before, union_by_name
from podiumcast.operators.versions import (
    as_player_versions,
    current_players,
    current_teams,
    current_votes,
    keep_first_per_key,
    fold_player_versions,
)
from podiumcast.plans.ballots import matched_votes
from podiumcast.plans.inputs import TYPED_TABLES, read_votes
from podiumcast.scratch import materialize, output_folder
from podiumcast.sources.partitioned_table import PartitionedTable
from podiumcast.sources.sinks import write_parquet
from podiumcast.sources.tables import Source, read_table

PLAYER_SUMMARY = [*PLAYER_IDENTITY, "gp", *BOX_METRICS]


def upsert_player_seasons(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Upsert player rows fetched on or after ``cutoff`` into the stored current statistics.

    The latest version replaces the whole row, and seasons without new rows are not rewritten.
    ``merge_action`` records whether each key was inserted, updated or unchanged since the cutoff.
    """
    versions = as_player_versions(read_table(spark, source, "player_seasons"))
    table = PartitionedTable(
        spark, f"{output_folder(spark, output)}/current_players", versions.schema
    )
    if not table.exists():
        table.overwrite(fold_player_versions(versions.filter(fetched_before(cutoff))))
    table.upsert(versions.filter(~fetched_before(cutoff)), fold_player_versions)

    action = (
        F.when(fetched_before(cutoff), "kept")
        .when(fetched_before(cutoff, "first_fetched_at"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        *PLAYER_SUMMARY, "fetched_at", action.alias("merge_action")
    )


def merge_ballots_into_votes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge extracted ballots into the stored votes, fully replacing each race with an incoming ballot.

    Stored players missing from the new ballot are deleted and archived in ``deleted_votes``.
    """
    output = output_folder(spark, output)
    columns = [*PLAYER_KEY, *VOTE_COUNTS]
    initial_load = read_votes(spark, source).select(
        *columns, F.lit("kept").alias("merge_action")
    )
    table = PartitionedTable(spark, f"{output}/merged_votes", initial_load.schema)
    if not table.exists():
        table.overwrite(initial_load)

    incoming = materialize(
        keep_first_per_key(matched_votes(spark, source, output), PLAYER_KEY, "row_no")
    )
    existing = table.read_races(incoming)
    deleted = materialize(
        existing.join(incoming, PLAYER_KEY, "left_anti").select(*columns)
    )
    deletions_table = PartitionedTable(spark, f"{output}/deleted_votes", deleted.schema)
    deletions_table.upsert(deleted, lambda df: df.distinct())

    existing_keys = existing.select(*PLAYER_KEY, F.lit("updated").alias("merge_action"))
    ballots = incoming.join(existing_keys, PLAYER_KEY, "left").fillna(
        {"merge_action": "inserted"}
    )
    table.replace_races(ballots, races=incoming)
    return table.read()


def _filter_affected_rows(df: DataFrame, affected: DataFrame) -> DataFrame:
    """Filter to the ``affected`` seasons or races, pushing the season range down to the scan."""
    min_season, max_season = affected.agg(F.min("season"), F.max("season")).first()
    return lookup_join(
        df.filter(F.col("season").between(min_season, max_season)),
        affected,
        affected.columns,
        "left_semi",
    )


def refresh_team_seasons(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Refresh the processed team table, rewriting only seasons with downloads on or after ``cutoff``."""
    downloads = read_table(spark, source, "team_seasons")
    initial_load = current_teams(downloads.filter(fetched_before(cutoff))).withColumn(
        "rewritten", F.lit(False)
    )
    table = PartitionedTable(
        spark, f"{output_folder(spark, output)}/current_teams", initial_load.schema
    )
    if not table.exists():
        table.overwrite(initial_load)
    seasons = materialize(
        downloads.filter(~fetched_before(cutoff)).select("season").distinct()
    )
    if not seasons.isEmpty():
        affected = _filter_affected_rows(downloads, seasons)
        table.replace_races(
            current_teams(affected).withColumn("rewritten", F.lit(True)), races=affected
        )
    return table.read()


def _materialize_current_players(downloads: DataFrame) -> DataFrame:
    return materialize(
        current_players(downloads).select(*PLAYER_IDENTITY, *PLAYER_METRICS)
    )


def _build_scaled_features(
    scaling: Scaling, latest_players: DataFrame, teams: DataFrame, votes: DataFrame
) -> DataFrame:
    return assemble_features(
        scaling.clean(latest_players), current_teams(teams), current_votes(votes)
    )


def _summarize_deliveries(inputs: list[DataFrame], cutoff: str) -> DataFrame:
    """Return each race's row count, checksum, and whether any row was fetched on or after ``cutoff``."""
    hash_cols = ["player_id", "team_id", "fetched_at", *VOTE_COUNTS]
    row_hashes = union_by_name(
        df.select(
            *RACE_KEY,
            "fetched_at",
            F.hash(*[name for name in hash_cols if name in df.columns]).alias("mark"),
        )
        for df in inputs
    )
    return row_hashes.groupBy(*RACE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum("mark").alias("checksum"),
        F.bool_or(~fetched_before(cutoff)).alias("refreshed"),
    )


def refresh_features_incrementally(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Update the feature table by recomputing only the races with new downloads.

    The initial load uses rows fetched before ``cutoff`` and freezes their medians, means and standard
    deviations; otherwise one new row would change every race. The ``feature_progress`` table stores
    each race's input row count and checksum as of its last computation, so late-arriving rows are
    detected regardless of fetch time. ``refreshed`` flags races with rows fetched on or after the cutoff.
    """
    output = output_folder(spark, output)
    inputs = [read_table(spark, source, name) for name in TYPED_TABLES]
    table = PartitionedTable(
        spark,
        f"{output}/current_features",
        build_schema(*PLAYER_IDENTITY, *FEATURES, "refreshed"),
    )
    statistics_path = f"{output}/frozen_scaling"
    progress_path = f"{output}/feature_progress"

    def load_scaling() -> Scaling:
        return Scaling.from_statistics(
            spark.read.parquet(statistics_path), PLAYER_METRICS
        )

    if not table.exists():
        pre_cutoff = [df.filter(fetched_before(cutoff)) for df in inputs]
        players = _materialize_current_players(pre_cutoff[0])
        write_parquet(scaling_statistics(players, PLAYER_METRICS), statistics_path)
        write_parquet(_summarize_deliveries(pre_cutoff, cutoff), progress_path)
        table.overwrite(
            _build_scaled_features(load_scaling(), players, *pre_cutoff[1:]).withColumn(
                "refreshed", F.lit(False)
            )
        )

    # Progress is written last. If an interruption loses it, races are recomputed with the same results.
    changed = input_summary = materialize(_summarize_deliveries(inputs, cutoff))
    if filesystem.exists(spark, progress_path):
        changed = materialize(
            input_summary.subtract(
                spark.read.schema(input_summary.schema).parquet(progress_path)
            )
        )
    if not changed.isEmpty():
        races = changed.select(*RACE_KEY)
        players, teams, votes = (_filter_affected_rows(df, races) for df in inputs)
        features = _build_scaled_features(
            load_scaling(), _materialize_current_players(players), teams, votes
        )
        table.replace_races(
            lookup_join(features, changed.select(*RACE_KEY, "refreshed"), RACE_KEY),
            races,
        )
        write_parquet(input_summary, progress_path)
    return table.read().select(
        *PLAYER_KEY, *BOX_METRICS, "w_pct", *VOTE_COUNTS, "composite_score", "refreshed"
    )
