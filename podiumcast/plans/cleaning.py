"""Clean raw player and team statistics to build the processed tables."""

import logging
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast import filesystem
from podiumcast.columns import PLAYER_IDENTITY, PLAYER_METRICS, TEAM_KEY, TEAM_METRICS
from podiumcast.operators.features import split_races_by_size
from podiumcast.operators.point_in_time import clean_as_of_season
from podiumcast.operators.scaling import Scaling, impute_nulls, scaling_statistics
from podiumcast.operators.selection import present_columns, select_present
from podiumcast.operators.versions import current_players
from podiumcast.plans.inputs import (
    read_player_metrics,
    read_players,
    read_teams,
    build_report_grid,
)
from podiumcast.scratch import materialize, output_folder
from podiumcast.sizing import is_small
from podiumcast.sources.season_files import (
    PLAYER_FILES,
    TEAM_FILES,
    FileKind,
    accepted_records,
    current_files,
    headers_in_use,
    is_csv_of,
    parse_files,
    rejected_records,
)
from podiumcast.sources.sinks import quarantine_rows, write_csv, write_parquet
from podiumcast.sources.tables import Source, read_as_delivered, read_table

log = logging.getLogger(__name__)


def validate_records(downloads: DataFrame, kind: FileKind, output: str) -> DataFrame:
    """Parse the current files, validate their headers, quarantine rejects and return the valid records."""
    parsed = materialize(
        parse_files(current_files(downloads.filter(is_csv_of(kind))), kind)
    )
    present_columns(headers_in_use(parsed, kind), kind.required, kind.wanted)
    quarantine_path = f"{output}/rejected_{kind.folder}"
    quarantine_rows(
        rejected_records(parsed),
        quarantine_path,
        f"records in the folder {kind.folder} were rejected",
    )
    return accepted_records(parsed, kind)


def clean_player_records(downloads: DataFrame, output: str) -> DataFrame:
    records = validate_records(downloads, PLAYER_FILES, output)
    return Scaling.fit(records, PLAYER_FILES.metrics).clean(records)


def clean_player_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Combine the raw player files into one median-imputed, standardised CSV table."""
    output = output_folder(spark, output)
    players = clean_player_records(read_table(spark, source, "season_files"), output)
    write_csv(players, f"{output}/player_records")
    return players


def clean_team_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Combine the raw team files into one CSV table, without imputation or scaling."""
    output = output_folder(spark, output)
    teams = validate_records(
        read_table(spark, source, "season_files"), TEAM_FILES, output
    )
    write_csv(teams, f"{output}/team_records")
    return teams


def delivered_players(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest player records with only the metrics present in the input schema."""
    raw_players = read_as_delivered(spark, source, "player_seasons")
    players = select_present(
        raw_players, [*PLAYER_IDENTITY, "fetched_at"], PLAYER_METRICS
    )
    if is_small(players):
        return current_players(players).drop("fetched_at")
    # Deduplicating before the shuffle sorts entire input splits, causing spills. Only very large races need it.
    (small_races,), (large_races,) = split_races_by_size(players)
    return (
        current_players(small_races, by_race=True)
        .unionByName(current_players(large_races))
        .drop("fetched_at")
    )


def clean_players(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Impute nulls in the latest player records with exact medians, then standardise and write them.

    Statistics are pooled across all leagues and seasons. Metrics missing from the input are skipped
    with a warning; a missing key column or an empty input raises an error.
    """
    players = materialize(delivered_players(spark, source))
    if players.isEmpty():
        raise ValueError("There are no player rows to clean.")
    scaling = Scaling.fit(
        players, [name for name in PLAYER_METRICS if name in players.columns]
    )
    return write_parquet(
        scaling.clean(players), f"{output_folder(spark, output)}/players"
    )


def clean_teams(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the latest team records with the metrics present in the input, without imputation or scaling."""
    input_cols = read_as_delivered(spark, source, "team_seasons").columns
    metrics = present_columns(input_cols, [*TEAM_KEY, "fetched_at"], TEAM_METRICS)
    teams = read_teams(spark, source).select(*TEAM_KEY, *metrics)
    return write_parquet(teams, f"{output_folder(spark, output)}/teams")


def metric_scaling_stats(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit and save the medians, means and standard deviations used in cleaning, for reuse on new data."""
    stats = scaling_statistics(read_players(spark, source), PLAYER_METRICS)
    report = build_report_grid(spark, metric=PLAYER_METRICS).join(
        stats, "metric", "left"
    )
    return write_parquet(
        report.fillna(0, ["n_rows", "n_missing"]),
        f"{output_folder(spark, output)}/scaling",
    )


def impute_player_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing metrics with exact medians, without scaling, and count the imputed values."""
    players = read_player_metrics(spark, source)
    return impute_nulls(players, Scaling.fit(players, PLAYER_METRICS).medians)


def approx_median_impute(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rank_error: float = 0.001,
) -> DataFrame:
    """Impute missing metrics with approximate medians, computed in one pass with bounded memory.

    ``rank_error`` bounds each fill value's rank distance from the true median, as a fraction of the value count.
    """
    if not 0 < rank_error < 0.5:
        raise ValueError(
            f"The rank error must lie between 0 and 0.5, not {rank_error}."
        )
    players = read_player_metrics(spark, source)
    # Reserve half of the error tolerance for rounding to integer ranks.
    accuracy = ceil(2 / rank_error)
    median_exprs = [
        F.percentile_approx(name, 0.5, accuracy).alias(name) for name in PLAYER_METRICS
    ]
    fill_values = players.agg(*median_exprs).first().asDict()
    log.info("Fill values: %s", fill_values)
    filesystem.write_json(
        spark, f"{output_folder(spark, output)}/fill_values.json", fill_values
    )
    return impute_nulls(players, fill_values)


def point_in_time_scaling(spark: SparkSession, source: Source) -> DataFrame:
    """Impute and standardise each season without using later seasons, to avoid look-ahead bias in backtests."""
    return clean_as_of_season(read_player_metrics(spark, source), PLAYER_METRICS)
