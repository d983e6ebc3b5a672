"""Model evaluation on held-out seasons."""

from dataclasses import asdict, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcast.columns import (
    CLASSES,
    DEFAULT_TOP_N,
    FEATURES,
    PLAYER_KEY,
    PODIUM_SIZE,
    PROBABILITY_COLUMNS,
    WINNER,
    build_schema,
)
from podiumcast.model.classifier import PodiumModel, max_concurrent_fits
from podiumcast.model.metrics import (
    accuracy,
    most_likely_class,
    log_loss,
    loss_by_tree_count,
)
from podiumcast.model.probabilities import rank_by_probability
from podiumcast.model.settings import (
    BACKTEST_SETTINGS,
    FULL_SETTINGS,
    SCREENING_SETTINGS,
    BoostingSettings,
)
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.selection import (
    get_latest_season,
    filter_season,
    filter_before_season,
    union_by_name,
)
from podiumcast.plans.features import read_training_rows
from podiumcast.plans.inputs import (
    model_stages,
    read_contenders,
    read_player_keys,
    read_podium,
    build_report_grid,
    target_season,
)
from podiumcast.scratch import materialize, output_folder
from podiumcast.session import create_local_dataframe, run_concurrently
from podiumcast.sources.sinks import quarantine_rows, write_parquet
from podiumcast.sources.tables import Source, read_table

# Hyperparameter overrides for each tuning trial; the first uses the base settings unchanged.
_TRIALS = [
    {},
    {"max_depth": 3, "learning_rate": 0.1},
    {"max_depth": 4, "learning_rate": 0.3, "subsample": 0.8},
    {"max_depth": 6, "learning_rate": 0.2, "subsample": 1.0},
]
_TRIAL_SCHEMA = build_schema(
    "trial_no",
    "max_depth",
    "learning_rate",
    "subsample",
    "rounds",
    "n_train",
    "n_valid",
    "log_loss",
    "accuracy",
)
_CALIBRATION_BINS = 10
_CURVE_STEP = 10


def walk_forward_backtest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = BACKTEST_SETTINGS,
) -> DataFrame:
    """Forecast each season that has votes with a model trained only on earlier seasons.

    Seasons are fitted concurrently and checkpointed to separate directories; a restart skips completed ones.
    """
    output = output_folder(spark, output)
    contenders = read_contenders(spark, source, top_n)
    first_season = contenders.agg(F.min("season")).first()[0]
    vote_seasons = read_table(spark, source, "award_votes").select("season").distinct()
    eligible = (
        contenders.filter(F.col("season") > first_season).select("season").distinct()
    )
    quarantine_rows(
        vote_seasons.subtract(eligible),
        f"{output}/skipped_seasons",
        "seasons have no history or no contenders",
    )
    targets = sorted(season for (season,) in vote_seasons.intersect(eligible).collect())

    stages = model_stages(spark, source, output)
    schema = build_schema(
        *PLAYER_KEY, "mvp_class", "n_train", *PROBABILITY_COLUMNS, "win_rank"
    )

    def compute_forecast(season: str) -> DataFrame:
        model = PodiumModel.fit(
            filter_before_season(contenders, season), FEATURES, settings
        )
        ranked = rank_by_probability(
            model.predict_proba(filter_season(contenders, season))
        )
        return ranked.select("*", model.size_column())

    def load_or_compute_forecast(season: str) -> DataFrame:
        scoped_stages = stages.depending_on((top_n, settings))
        return scoped_stages.table(
            f"backtest/target={quote(season, safe='')}",
            schema,
            lambda: compute_forecast(season),
        )

    forecasts = run_concurrently(
        spark, load_or_compute_forecast, targets, max_concurrent_fits(contenders)
    )
    return union_by_name(forecasts or [spark.createDataFrame([], schema)])


def historical_accuracy(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = BACKTEST_SETTINGS,
) -> DataFrame:
    """Report per-season backtest accuracy and how many actual winners were shortlisted."""
    output = output_folder(spark, output)
    forecasts = walk_forward_backtest(
        spark, source, output, top_n=top_n, settings=settings
    )
    is_winner = F.col("mvp_class") == WINNER
    season_counts = forecasts.groupBy("season", "n_train").agg(
        F.count_if(is_winner).alias("n_reachable"),
        F.count_if(is_winner & (F.col("win_rank") == 1)).alias("n_hits"),
        F.count_if(is_winner & (F.col("win_rank") <= PODIUM_SIZE)).alias("n_top_three"),
    )
    winners = (
        read_podium(spark, source)
        .filter(is_winner)
        .join(read_player_keys(spark, source), PLAYER_KEY)
    )
    report = (
        season_counts.join(
            winners.groupBy("season").agg(F.count("*").alias("n_races")),
            "season",
            "left",
        )
        .fillna({"n_races": 0})
        .select("season", "n_train", "n_races", "n_reachable", "n_hits", "n_top_three")
        .withColumn("accuracy", F.try_divide("n_hits", "n_races"))
    )
    return write_parquet(report, f"{output}/accuracy")


def _count_seasons(df: DataFrame) -> int:
    n_seasons = df.select("season").distinct().count()
    if n_seasons < 2:
        raise ValueError(
            "Holding seasons out needs a training set of at least two seasons."
        )
    return n_seasons


def cross_validate_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    folds: int = 5,
    settings: BoostingSettings = SCREENING_SETTINGS,
) -> DataFrame:
    """Return out-of-fold forecasts for every training row, with folds grouped by season.

    Seasons are assigned to folds round-robin. Per-fold metrics and a confusion matrix are also written.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    output, train_df = output_folder(spark, output), read_training_rows(spark, source)
    n_seasons = _count_seasons(train_df)
    # An unpartitioned window is safe here: there is only one row per season.
    fold_id = (F.row_number().over(Window.orderBy("season")) - 1) % folds
    train_df = materialize(
        lookup_join(
            train_df,
            train_df.select("season").distinct().withColumn("fold", fold_id),
            ["season"],
        )
    )

    def predict_out_of_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        model = PodiumModel.fit(train_df.filter(~is_held_out), FEATURES, settings)
        return model.predict_proba(train_df.filter(is_held_out)).select(
            *PLAYER_KEY, "fold", "mvp_class", model.size_column(), *PROBABILITY_COLUMNS
        )

    fold_dfs = run_concurrently(
        spark,
        predict_out_of_fold,
        range(min(folds, n_seasons)),
        max_concurrent_fits(train_df, most=5),
    )
    forecasts = materialize(union_by_name(fold_dfs))
    fold_metrics = forecasts.groupBy("fold").agg(
        F.count("*").alias("n_rows"), log_loss(), accuracy()
    )
    write_parquet(fold_metrics, f"{output}/fold_scores")
    confusion = forecasts.groupBy(
        "mvp_class", most_likely_class().alias("likeliest_class")
    )
    write_parquet(confusion.agg(F.count("*").alias("n_rows")), f"{output}/confusion")
    return forecasts


def calibration_table(forecasts: DataFrame) -> DataFrame:
    """Compute each class's observed frequency in ten equal-width bins of predicted probability."""
    class_probabilities = forecasts.select(
        F.col("mvp_class").alias("true_class"),
        F.posexplode(F.array(*PROBABILITY_COLUMNS)).alias("mvp_class", "probability"),
    )
    bin_no = F.least(
        F.floor(F.col("probability") * _CALIBRATION_BINS), F.lit(_CALIBRATION_BINS - 1)
    )
    bins = class_probabilities.groupBy(
        "mvp_class", bin_no.cast("int").alias("bin_no")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("true_class") == F.col("mvp_class")).alias("n_true"),
        # Clamp the mean: floating-point error when summing equal values could push it outside the bin.
        F.least(
            F.greatest(F.avg("probability"), F.min("probability")), F.max("probability")
        ).alias("mean"),
    )
    grid = build_report_grid(
        forecasts.sparkSession, mvp_class=CLASSES, bin_no=range(_CALIBRATION_BINS)
    )
    return (
        grid.join(bins, grid.columns, "left")
        .fillna(0, ["n_rows", "n_true"])
        .select(
            *grid.columns,
            F.sum("n_true").over(Window.partitionBy("mvp_class")).alias("class_total"),
            "n_rows",
            "n_true",
            F.col("mean").alias("mean_probability"),
            F.try_divide("n_true", "n_rows").alias("observed_share"),
        )
    )


def forecast_calibration(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    settings: BoostingSettings = SCREENING_SETTINGS,
) -> DataFrame:
    """Compare out-of-fold predicted probabilities with observed class frequencies."""
    return calibration_table(
        cross_validate_model(spark, source, output, settings=settings)
    )


def tune_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    settings: BoostingSettings = SCREENING_SETTINGS,
) -> DataFrame:
    """Tune hyperparameters, validating on the last training season, then refit and save the best model.

    The target season is excluded. A restart skips completed trials.
    """
    output = output_folder(spark, output)
    train_df = read_training_rows(spark, source)
    _count_seasons(train_df)
    validation_season = get_latest_season(train_df)
    candidates = dict(
        enumerate([replace(settings, **overrides) for overrides in _TRIALS], start=1)
    )
    stages = model_stages(spark, source, output)

    def run_trial(trial_no: int) -> DataFrame:
        model = PodiumModel.fit(
            filter_before_season(train_df, validation_season),
            FEATURES,
            candidates[trial_no],
        )
        metrics = model.predict_proba(filter_season(train_df, validation_season)).agg(
            model.size_column(), F.count("*").alias("n_valid"), log_loss(), accuracy()
        )
        trial_params = {"trial_no": trial_no, **asdict(model.settings)}
        return metrics.withColumns(
            {name: F.lit(value) for name, value in trial_params.items()}
        )

    def load_or_run_trial(trial_no: int) -> DataFrame:
        scoped_stages = stages.depending_on(candidates[trial_no])
        return scoped_stages.table(
            f"trials/trial={trial_no}", _TRIAL_SCHEMA, lambda: run_trial(trial_no)
        )

    trials = union_by_name(
        run_concurrently(
            spark, load_or_run_trial, candidates, max_concurrent_fits(train_df)
        )
    )
    best_trial_no = trials.orderBy("log_loss", "trial_no").first()["trial_no"]
    stages.depending_on(candidates[best_trial_no]).run(
        "tuned_model",
        lambda path: PodiumModel.fit(
            train_df, FEATURES, candidates[best_trial_no]
        ).save(spark, path),
    )
    return trials.withColumn("is_best", F.col("trial_no") == best_trial_no)


def boosting_loss_curve(
    spark: SparkSession,
    source: Source,
    *,
    season: str | None = None,
    settings: BoostingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Compute log loss on the training set and the target season every ten boosting rounds.

    A held-out loss that is still decreasing suggests adding trees; an increasing one suggests using fewer.
    """
    contenders = read_contenders(spark, source, DEFAULT_TOP_N)
    target = target_season(spark, source, season)
    train_df = filter_before_season(contenders, target)
    model = PodiumModel.fit(train_df, FEATURES, settings)
    (n_train, train_losses), (n_test, test_losses) = run_concurrently(
        spark,
        lambda df: loss_by_tree_count(model, df),
        [train_df, filter_season(contenders, target)],
    )
    round_counts = [*range(_CURVE_STEP, settings.rounds, _CURVE_STEP), settings.rounds]
    return create_local_dataframe(
        spark,
        [
            (n, n_train, n_test, train_losses[n - 1], test_losses[n - 1])
            for n in round_counts
        ],
        "rounds int, n_train bigint, n_test bigint, train_loss double, test_loss double",
    )
