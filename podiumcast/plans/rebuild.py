"""End-to-end pipeline from downloaded files and pages to a forecast, run as resumable stages."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.columns import (
    BOX_METRICS,
    DEFAULT_TOP_N,
    PLAYER_IDENTITY,
    PLAYER_KEY,
    PROBABILITY_COLUMNS,
    TEAM_KEY,
    VOTE_COUNTS,
    build_schema,
)
from podiumcast.functions.numbers import format_percent
from podiumcast.model.classifier import PodiumModel
from podiumcast.model.probabilities import rank_by_probability
from podiumcast.model.settings import FULL_SETTINGS, BoostingSettings
from podiumcast.operators.features import assemble_features
from podiumcast.operators.labels import complete_labels, join_labels, rank_podium
from podiumcast.operators.ranking import check_shortlist_size, top_n_per_season
from podiumcast.operators.selection import (
    get_latest_season,
    filter_season,
    filter_before_season,
)
from podiumcast.operators.versions import keep_first_per_key
from podiumcast.plans.ballots import matched_votes
from podiumcast.plans.boards import BOARD_COLUMNS, contender_board
from podiumcast.plans.cleaning import validate_records, clean_player_records
from podiumcast.plans.forecasts import write_reports
from podiumcast.plans.ingest import land_downloads
from podiumcast.plans.labels import LABEL_SCHEMA
from podiumcast.plans.stored import (
    FILE_FEATURES,
    read_stored_features,
    stored_contenders,
    non_null_features,
)
from podiumcast.scratch import materialize, output_folder
from podiumcast.sources.class_maps import named_class_map
from podiumcast.sources.resume import Stages
from podiumcast.sources.season_files import PLAYER_FILES, TEAM_FILES
from podiumcast.sources.sinks import read_stored
from podiumcast.sources.tables import Source, input_fingerprint, read_table


class _BuildResult(NamedTuple):
    stages: Stages
    votes: DataFrame
    features: DataFrame
    labels: DataFrame


def _build_tables(
    spark: SparkSession, source: Source, output: str | None
) -> _BuildResult:
    """Run the stages up to the label table. Each stage reads the stored output of upstream stages."""
    output = f"{output_folder(spark, output)}/from_raw"
    fingerprint = input_fingerprint(
        spark, source, "season_files", "ballot_pages", "player_directory"
    )
    stages = Stages(spark, output, fingerprint)

    downloads = read_table(spark, source, "season_files")
    raw_path = stages.run(
        "raw",
        lambda path: land_downloads(downloads, path, f"{output}/failed_downloads"),
    )
    raw_files = read_table(spark, {"season_files": raw_path}, "season_files").select(
        *downloads.columns
    )

    players = stages.table(
        "players",
        build_schema(*PLAYER_IDENTITY, *PLAYER_FILES.metrics),
        lambda: keep_first_per_key(
            clean_player_records(raw_files, output), PLAYER_KEY, "record_no"
        ),
    )
    teams = stages.table(
        "teams",
        build_schema(*TEAM_KEY, *TEAM_FILES.metrics),
        lambda: keep_first_per_key(
            validate_records(raw_files, TEAM_FILES, output), TEAM_KEY, "record_no"
        ),
    )
    votes = stages.table(
        "votes",
        build_schema(*PLAYER_KEY, *VOTE_COUNTS),
        lambda: keep_first_per_key(
            matched_votes(spark, source, output), PLAYER_KEY, "row_no"
        ),
    )
    features = stages.table(
        "features",
        build_schema(*PLAYER_IDENTITY, *FILE_FEATURES),
        lambda: assemble_features(players, teams, votes),
    )
    podium = stages.table("podium", LABEL_SCHEMA, lambda: rank_podium(votes))
    labels = stages.table(
        "labels", LABEL_SCHEMA, lambda: complete_labels(players, podium)
    )
    return _BuildResult(stages, votes, features, labels)


def rebuild_from_raw(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the ingestion, cleaning, ballot, feature and label stages, and return the labelled features.

    Duplicate IDs within a file or ballot keep their first row. A rerun on the same output resumes
    from the first incomplete stage, or starts from the beginning if the inputs have changed.
    """
    build = _build_tables(spark, source, output)
    return join_labels(build.features, build.labels).select(
        *PLAYER_IDENTITY,
        *BOX_METRICS,
        "w",
        "w_pct",
        *VOTE_COUNTS,
        "composite_score",
        "mvp_class",
    )


def forecast_from_raw(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Build a ranked forecast from downloaded files and awards pages in one run.

    The model uses every metric available in the files. A rerun reuses completed tables and the
    saved model; changing the settings refits the model but keeps the tables.
    """
    check_shortlist_size(top_n)
    build = _build_tables(spark, source, output)
    target_season = season if season is not None else get_latest_season(build.votes)

    def train_model(path: str) -> None:
        feature_cols = non_null_features(build.features)
        train_df = top_n_per_season(
            filter_before_season(build.features, target_season), top_n
        )
        PodiumModel.fit(
            materialize(join_labels(train_df, build.labels)), feature_cols, settings
        ).save(spark, path)

    stages = build.stages.depending_on((target_season, top_n, settings))
    model_path = stages.run("model", train_model)

    def build_forecast() -> DataFrame:
        contenders = top_n_per_season(
            filter_season(build.features, target_season), top_n
        )
        return rank_by_probability(
            PodiumModel.load(spark, model_path).predict_proba(contenders)
        )

    schema = build_schema(
        *PLAYER_KEY, "player_name", "score_rank", *PROBABILITY_COLUMNS, "win_rank"
    )
    return stages.table("forecast", schema, build_forecast)


def _resolve_table_paths(
    spark: SparkSession, source: Source, output: str, **given: str | None
) -> list[str]:
    """Return the path of each named table, running the build to supply any that are missing."""
    build_dir = (
        None
        if all(given.values())
        else _build_tables(spark, source, output).stages.output
    )
    return [path or f"{build_dir}/{name}" for name, path in given.items()]


def board_from_stored_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    features: str | None = None,
    labels: str | None = None,
) -> DataFrame:
    """Return the shortlists for leagues with file feeds, from stored ``features`` and ``labels``.

    If their paths are omitted, the tables are built once under ``output``. Later runs on the same
    output reuse them, even with a different ``season`` or ``top_n``.
    """
    check_shortlist_size(top_n)
    features, labels = _resolve_table_paths(
        spark, source, output_folder(spark, output), features=features, labels=labels
    )
    return contender_board(
        spark, {}, season=season, top_n=top_n, features=features, labels=labels
    )


def report_from_stored_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    map_name: str = "winner_first",
    settings: BoostingSettings = FULL_SETTINGS,
    features: str | None = None,
    labels: str | None = None,
    votes: str | None = None,
) -> DataFrame:
    """Fit one model and report a season's contenders, picks and percentages for leagues with file feeds.

    Reads the stored ``features``, ``labels`` and ``votes`` tables and the class map ``map_name``. If
    their paths are omitted, the tables are built once under ``output``. Writes the same reports as
    ``forecast_season`` to the ``report`` folder.
    """
    check_shortlist_size(top_n)
    output = output_folder(spark, output)
    class_map = named_class_map(read_table(spark, source, "class_maps"), map_name)
    features, labels, votes = _resolve_table_paths(
        spark, source, output, features=features, labels=labels, votes=votes
    )
    ballots = read_stored(spark, votes, build_schema(*PLAYER_KEY))
    target_season = season if season is not None else get_latest_season(ballots)

    board = materialize(
        stored_contenders(spark, features, labels, top_n).filter(
            F.col("season") <= target_season
        )
    )
    feature_cols = non_null_features(read_stored_features(spark, features))
    model = PodiumModel.fit(
        filter_before_season(board, target_season), feature_cols, settings, class_map
    )
    scored = model.predict_proba(filter_season(board, target_season)).select(
        *BOARD_COLUMNS, *PROBABILITY_COLUMNS
    )
    return write_reports(rank_by_probability(scored), f"{output}/report").select(
        *BOARD_COLUMNS,
        model.size_column(),
        *PROBABILITY_COLUMNS,
        *[
            format_percent(F.col(name)).alias(f"{name}_text")
            for name in PROBABILITY_COLUMNS
        ],
        "win_rank",
        (F.col("win_rank") == 1).alias("is_pick"),
    )
