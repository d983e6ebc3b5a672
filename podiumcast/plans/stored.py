"""Read precomputed feature and label tables, without needing the raw downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.columns import (
    FEATURES,
    PLAYER_IDENTITY,
    PLAYER_KEY,
    SCORE_COLUMNS,
    VOTE_COUNTS,
    build_schema,
)
from podiumcast.operators.labels import join_labels
from podiumcast.operators.ranking import check_shortlist_size, top_n_per_season
from podiumcast.operators.selection import present_columns, filter_season
from podiumcast.plans.labels import LABEL_SCHEMA
from podiumcast.sources.season_files import PLAYER_FILES, TEAM_FILES
from podiumcast.sources.sinks import read_stored

# Features of leagues that deliver season files; a superset of the typed-row features.
FILE_FEATURES = [
    *PLAYER_FILES.metrics,
    *TEAM_FILES.metrics,
    *VOTE_COUNTS,
    *SCORE_COLUMNS,
]


def read_stored_features(spark: SparkSession, path: str) -> DataFrame:
    features = read_stored(
        spark,
        path,
        build_schema(*PLAYER_IDENTITY, *dict.fromkeys([*FILE_FEATURES, *FEATURES])),
    )
    present_columns(
        features.columns, [*PLAYER_KEY, "player_name", "composite_score"], []
    )
    return features


def non_null_features(features: DataFrame) -> list[str]:
    """Return the feature columns with at least one non-null value, in the model's feature order."""
    columns = [name for name in FILE_FEATURES if name in features.columns]
    return [
        name
        for name, count in zip(columns, features.agg(*map(F.count, columns)).first())
        if count
    ]


def stored_contenders(
    spark: SparkSession,
    features_path: str | None,
    labels_path: str | None,
    top_n: int,
    season: str | None = None,
) -> DataFrame:
    """Return the shortlists for one or all seasons, with ``mvp_class``. Unlabelled rows are dropped before ranking."""
    check_shortlist_size(top_n)
    if not (features_path and labels_path):
        raise ValueError(
            "Give the locations of both the feature table and the label table."
        )
    labelled = join_labels(
        read_stored_features(spark, features_path),
        read_stored(spark, labels_path, LABEL_SCHEMA),
    )
    return top_n_per_season(
        labelled if season is None else filter_season(labelled, season), top_n
    )
