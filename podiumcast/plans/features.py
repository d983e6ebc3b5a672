"""Build the feature table and the training set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from podiumcast import filesystem
from podiumcast.columns import (
    BOX_METRICS,
    DEFAULT_TOP_N,
    FEATURES,
    PLAYER_IDENTITY,
    PLAYER_KEY,
    PLAYER_METRICS,
    SCORE_COLUMNS,
    TEAM_KEY,
    TEAM_METRICS,
    build_schema,
)
from podiumcast.operators.features import assemble_features, join_votes, score_races
from podiumcast.operators.selection import filter_before_season
from podiumcast.plans.cleaning import clean_players, clean_teams
from podiumcast.plans.inputs import (
    read_contenders,
    read_players,
    read_votes,
    target_season,
)
from podiumcast.scratch import materialize, output_folder
from podiumcast.session import run_concurrently
from podiumcast.sizing import input_bytes
from podiumcast.sources.sinks import write_csv, write_parquet
from podiumcast.sources.tables import Source, has_table, table_path

FEATURE_SCHEMA = build_schema(*PLAYER_IDENTITY, *FEATURES)
# The feature CSV is over ten times the size of the player input, so compress it when the input exceeds this.
PLAIN_CSV_BYTES = 128 * 1024 * 1024


def build_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the feature table: cleaned players with team records, votes, normalized metrics and the score.

    If the votes table is missing, the job warns and defaults votes to 0. The CSV output is overwritten
    only after validating that the joins preserved the player row count. Large outputs are gzipped.
    """
    output = output_folder(spark, output)
    players, teams = run_concurrently(
        spark,
        lambda clean_fn: clean_fn(spark, source, output),
        [clean_players, clean_teams],
    )
    players = players.to(build_schema(*PLAYER_IDENTITY, *PLAYER_METRICS))
    teams = teams.to(build_schema(*TEAM_KEY, *TEAM_METRICS))
    votes = (
        read_votes(spark, source) if has_table(spark, source, "award_votes") else None
    )

    features = assemble_features(players, teams, votes)
    if (n_joined := features.count()) != (n_players := players.count()):
        raise RuntimeError(f"The joins turned {n_players} player rows into {n_joined}.")
    write_csv(
        features, f"{output}/features", compress=input_bytes(players) > PLAIN_CSV_BYTES
    )
    return features


def build_features_without_votes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the feature table from statistics only; votes default to 0, which caps the score at 0.6."""
    table_paths = {
        name: table_path(spark, source, name)
        for name in ("player_seasons", "team_seasons")
    }
    return build_features(spark, table_paths, output)


def unimputed_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each race from its raw statistics without imputation; nulls are excluded from a player's mean."""
    players = read_players(spark, source).select(*PLAYER_KEY, *BOX_METRICS)
    players_with_votes = materialize(join_votes(players, read_votes(spark, source)))
    return score_races(players_with_votes).select(*PLAYER_KEY, *SCORE_COLUMNS)


def feature_list(exclude: Sequence[str] = ()) -> list[str]:
    """Return the model's feature columns in fixed order. IDs, names, season and label are never included."""
    if unknown := [name for name in exclude if name not in FEATURES]:
        raise ValueError(f"These are not features: {', '.join(unknown)}.")
    return [name for name in FEATURES if name not in exclude]


def read_training_rows(
    spark: SparkSession,
    source: Source,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the labelled contenders from all seasons before the target season."""
    return filter_before_season(
        read_contenders(spark, source, top_n), target_season(spark, source, season)
    )


def training_matrix(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Write the training set for a target season, along with its ordered feature list."""
    output = output_folder(spark, output)
    feature_cols = feature_list(exclude)
    train_df = read_training_rows(spark, source, season, top_n)
    written_df = write_parquet(
        train_df.select(*PLAYER_KEY, "mvp_class", *feature_cols),
        f"{output}/training_set",
    )
    filesystem.write_json(spark, f"{output}/training_features.json", feature_cols)
    return written_df
