"""Derived input tables shared across jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.columns import (
    BOX_METRICS,
    PLAYER_IDENTITY,
    PLAYER_KEY,
    PLAYER_METRICS,
    TEAM_KEY,
    TEAM_METRICS,
)
from podiumcast.operators.features import (
    assemble_features,
    composite_score,
    extend_ranges_with_fills,
    join_votes,
    score_races,
    materialize_panel,
)
from podiumcast.operators.labels import complete_labels, rank_podium
from podiumcast.operators.names import build_name_lookup
from podiumcast.operators.ranking import (
    check_shortlist_size,
    materialize_shortlists,
    top_n_per_season,
)
from podiumcast.operators.scaling import Scaling
from podiumcast.operators.selection import get_latest_season, filter_season
from podiumcast.operators.versions import current_players, current_teams, current_votes
from podiumcast.scratch import materialize
from podiumcast.sources.resume import Stages
from podiumcast.sources.season_files import (
    PLAYER_FILES,
    accepted_records,
    current_files,
    is_csv_of,
    parse_files,
)
from podiumcast.sources.tables import Source, input_fingerprint, read_table

TYPED_TABLES = ("player_seasons", "team_seasons", "award_votes")


def read_players(spark: SparkSession, source: Source) -> DataFrame:
    return current_players(read_table(spark, source, "player_seasons"))


def read_teams(spark: SparkSession, source: Source) -> DataFrame:
    return current_teams(read_table(spark, source, "team_seasons"))


def read_votes(spark: SparkSession, source: Source) -> DataFrame:
    return current_votes(read_table(spark, source, "award_votes"))


def read_podium(spark: SparkSession, source: Source) -> DataFrame:
    return rank_podium(read_votes(spark, source)).select(*PLAYER_KEY, "mvp_class")


def read_player_keys(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "player_seasons").select(*PLAYER_KEY).distinct()


def read_player_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the keys and raw metrics of the current player rows, materialized for reuse."""
    return materialize(read_players(spark, source).select(*PLAYER_KEY, *PLAYER_METRICS))


def read_player_records(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the current player files and return the valid records."""
    files = current_files(
        read_table(spark, source, "season_files").filter(is_csv_of(PLAYER_FILES))
    )
    return accepted_records(parse_files(files, PLAYER_FILES), PLAYER_FILES)


def read_name_lookup(spark: SparkSession, source: Source) -> DataFrame:
    return build_name_lookup(read_table(spark, source, "player_directory"))


def target_season(
    spark: SparkSession, source: Source, season: str | None = None
) -> str | None:
    """Return the season to forecast: ``season`` if given, otherwise the latest one with ballots."""
    return (
        season
        if season is not None
        else get_latest_season(read_table(spark, source, "award_votes"))
    )


def score_downloads(
    players: DataFrame, votes: DataFrame, season: str | None = None
) -> DataFrame:
    """Compute normalized metrics, ``composite_score`` and ``box_score`` for each current player.

    ``box_score`` excludes votes. Standardization does not affect min-max normalization, so scoring
    needs only the three box metrics and their medians. The medians are computed over all seasons
    even if only one ``season`` is scored.
    """
    latest_players = current_players(players).select(
        *PLAYER_KEY, "player_name", *BOX_METRICS
    )
    panel = materialize(join_votes(latest_players, current_votes(votes)))
    imputed = Scaling.fit(panel, BOX_METRICS).impute_median(panel)
    scored = score_races(imputed if season is None else filter_season(imputed, season))
    return scored.withColumn("box_score", composite_score(BOX_METRICS))


def read_scores(
    spark: SparkSession, source: Source, season: str | None = None
) -> DataFrame:
    players, votes = (
        read_table(spark, source, name) for name in ("player_seasons", "award_votes")
    )
    return score_downloads(players, votes, season)


def read_player_features(
    spark: SparkSession,
    source: Source,
    metrics: Sequence[str] = tuple(PLAYER_METRICS),
    season: str | None = None,
) -> DataFrame:
    """Return each current player's standardized ``metrics``, votes, normalized metrics and score.

    Team metrics are not joined. Scaling is fitted on all seasons even if only one ``season`` is requested.
    """
    downloads = read_table(spark, source, "player_seasons").select(
        *PLAYER_IDENTITY, *metrics, "fetched_at"
    )
    panel = materialize_panel(downloads, read_votes(spark, source))
    scaling = Scaling.fit(panel, metrics)
    selected = panel if season is None else filter_season(panel, season)
    return scaling.standardize(
        score_races(
            extend_ranges_with_fills(scaling.impute_median(selected), scaling.medians)
        )
    )


def read_features(
    spark: SparkSession, source: Source, metrics: Sequence[str] = tuple(PLAYER_METRICS)
) -> DataFrame:
    """Build the feature table directly from the input tables."""
    players = materialize(
        read_players(spark, source).select(*PLAYER_IDENTITY, *metrics)
    )
    scaling = Scaling.fit(players, metrics)
    features = assemble_features(
        scaling.impute_median(players),
        read_teams(spark, source),
        read_votes(spark, source),
    )
    return scaling.standardize(features).select(
        *features.drop(*TEAM_METRICS).columns, *TEAM_METRICS
    )


def read_contenders(
    spark: SparkSession,
    source: Source,
    top_n: int,
    podium: DataFrame | None = None,
    season: str | None = None,
) -> DataFrame:
    """Return the shortlists for one or all seasons, with ``score_rank``, all features and ``mvp_class``.

    Labels come from ``podium``, which defaults to the vote-derived podium. Teams and labels are
    joined after the top-N filter, when only a few rows per race remain.
    """
    check_shortlist_size(top_n)
    shortlist = top_n_per_season(
        read_player_features(spark, source, season=season), top_n
    )
    with_teams = shortlist.join(read_teams(spark, source), TEAM_KEY, "left")
    labels = read_podium(spark, source) if podium is None else podium
    return materialize_shortlists(complete_labels(with_teams, labels))


def model_stages(spark: SparkSession, source: Source, output: str) -> Stages:
    """Return resumable stages that are invalidated when the typed input tables change."""
    return Stages(spark, output, input_fingerprint(spark, source, *TYPED_TABLES))


def build_report_grid(spark: SparkSession, **axes: Iterable) -> DataFrame:
    """Build the Cartesian product of ``axes``, so a report includes combinations with no data."""
    grid = spark.range(1, numPartitions=1).drop("id")
    for name, values in axes.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid
