"""Train and save models, and score with a saved model."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcast import filesystem
from podiumcast.columns import (
    BOX_METRICS,
    BOX_NORMS,
    DEFAULT_TOP_N,
    FEATURES,
    PLAYER_KEY,
    PROBABILITY_COLUMNS,
    RACE_KEY,
    WINNER,
)
from podiumcast.model.classifier import PodiumModel
from podiumcast.model.inspection import compute_split_gains
from podiumcast.model.probabilities import classes_by_likelihood
from podiumcast.model.score_weights import fit_score_weights
from podiumcast.model.settings import FULL_SETTINGS, BoostingSettings
from podiumcast.operators.labels import complete_labels, join_labels
from podiumcast.operators.ranking import check_shortlist_size, top_n_per_season
from podiumcast.operators.selection import filter_before_season
from podiumcast.plans.features import FEATURE_SCHEMA, feature_list, read_training_rows
from podiumcast.plans.inputs import (
    read_contenders,
    read_features,
    read_podium,
    target_season,
)
from podiumcast.plans.labels import LABEL_SCHEMA
from podiumcast.scratch import materialize, output_folder
from podiumcast.session import create_local_dataframe
from podiumcast.sources.class_maps import load_class_map
from podiumcast.sources.partitioned_table import write_by_season
from podiumcast.sources.sinks import read_stored, write_parquet
from podiumcast.sources.tables import Source

log = logging.getLogger(__name__)

_CHOICES = 3


def train_award_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
    exclude: Sequence[str] = (),
    class_map: str | None = None,
    features: str | None = None,
    labels: str | None = None,
) -> DataFrame:
    """Train the podium model on contenders before the target season, then save, reload and score them.

    ``features`` and ``labels`` are paths to stored tables; by default both are built from the
    source. ``class_map`` is a JSON file of class codes; the default is the identity mapping.
    """
    check_shortlist_size(top_n)
    output = output_folder(spark, output)
    feature_names = feature_list(exclude)
    class_codes = load_class_map(spark, class_map) if class_map else None
    if features:
        feature_table = read_stored(spark, features, FEATURE_SCHEMA)
    else:
        feature_table = write_parquet(
            read_features(spark, source), f"{output}/model_features"
        )
    if labels:
        label_table = read_stored(spark, labels, LABEL_SCHEMA)
    else:
        all_labels = complete_labels(
            feature_table.select(*PLAYER_KEY), read_podium(spark, source)
        )
        label_table = write_parquet(all_labels, f"{output}/model_labels")

    prior_features = filter_before_season(
        feature_table, target_season(spark, source, season)
    )
    if labels:
        train_df = materialize(
            top_n_per_season(join_labels(prior_features, label_table), top_n)
        )
    else:
        # Every row with a non-null key has a label, so only the shortlists need to be joined.
        shortlists = top_n_per_season(
            prior_features.dropna(subset=PLAYER_KEY), top_n
        ).drop("score_rank")
        train_df = materialize(
            top_n_per_season(join_labels(shortlists, label_table), top_n)
        )
    PodiumModel.fit(train_df, feature_names, settings, class_codes).save(
        spark, f"{output}/model"
    )
    scored = PodiumModel.load(spark, f"{output}/model").predict_proba(train_df)
    return scored.select(*PLAYER_KEY, "mvp_class", *PROBABILITY_COLUMNS)


def fit_and_save(
    train_df: DataFrame, output: str | None, settings: BoostingSettings
) -> str:
    """Fit a model on all features, save it separately from the main model, and return its path."""
    path = f"{output_folder(train_df.sparkSession, output)}/draft_model"
    PodiumModel.fit(train_df, FEATURES, settings).save(train_df.sparkSession, path)
    return path


def likeliest_classes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
    features: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Score every season's contenders with a saved model and return the three most likely classes for each.

    ``model`` and ``features`` are paths to a saved model and a stored feature table; either is
    built from the source if omitted. Scoring does not read labels.
    """
    check_shortlist_size(top_n)
    output = output_folder(spark, output)
    labelled = None if model and features else read_contenders(spark, source, top_n)
    model = model or fit_and_save(
        filter_before_season(labelled, target_season(spark, source)), output, settings
    )
    if features:
        contenders = top_n_per_season(
            read_stored(spark, features, FEATURE_SCHEMA), top_n
        )
    else:
        contenders = labelled.drop("mvp_class")

    top_classes = F.posexplode(F.slice(classes_by_likelihood(), 1, _CHOICES)).alias(
        "position", "choice"
    )
    predictions = (
        PodiumModel.load(spark, model)
        .predict_proba(contenders)
        .select(*PLAYER_KEY, top_classes)
        .withColumn("choice_no", F.col("position") + 1)
        .select(
            *PLAYER_KEY, "choice_no", "choice.predicted_class", "choice.probability"
        )
    )
    return write_by_season(predictions, f"{output}/predictions")


def feature_importance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
    settings: BoostingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Compute each feature's share of the total split gain in a saved ``model``, fitting one if omitted."""
    model = model or fit_and_save(read_training_rows(spark, source), output, settings)
    gains = compute_split_gains(spark, PodiumModel.load(spark, model), model)
    # Unpartitioned windows are safe here: there is only one row per feature.
    share = F.try_divide("gain", F.sum("gain").over(Window.partitionBy()))
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature_no"))
    importances = gains.select(
        "feature", "feature_no", F.coalesce(share, F.lit(0.0)).alias("importance")
    )
    return importances.withColumn("importance_rank", rank)


def fit_composite_weights(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    penalty: float = 0.001,
) -> DataFrame:
    """Fit the score weights that best explain past winners, excluding vote metrics.

    The features are the three normalized box-score metrics and the team's win percentage, which
    defaults to 0.5 when missing. ``weight_fit.json`` records the iteration count and convergence status.
    """
    if penalty <= 0:
        raise ValueError(
            "The penalty must be above 0, or the weights need not be finite."
        )
    output = output_folder(spark, output)
    features = [*BOX_NORMS, "w_pct"]
    train_df = materialize(
        complete_labels(
            read_features(spark, source, BOX_METRICS), read_podium(spark, source)
        )
        .fillna({**dict.fromkeys(BOX_NORMS, 0.0), "w_pct": 0.5})
        .withColumn("w_pct", F.least(F.greatest("w_pct", F.lit(0.0)), F.lit(1.0)))
        .select(*RACE_KEY, *features, (F.col("mvp_class") == WINNER).alias("won"))
    )
    fit = fit_score_weights(train_df, features, penalty)
    log.log(
        logging.INFO if fit.converged else logging.WARNING,
        "Fitted the score weights: %s",
        fit,
    )
    filesystem.write_json(spark, f"{output}/weight_fit.json", fit._asdict())
    weights = [
        (feature, weight, fit.n_races) for feature, weight in zip(features, fit.weights)
    ]
    weights_df = create_local_dataframe(
        spark, weights, "feature string, weight double, n_races bigint"
    )
    return write_parquet(weights_df, f"{output}/score_weights")
