"""Forecasts of a season's podium."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcast.columns import (
    BOX_METRICS,
    CLASSES,
    DEFAULT_TOP_N,
    FEATURES,
    MAX_TOP_N,
    PLAYER_KEY,
    PROBABILITY_COLUMNS,
    RACE_KEY,
    SHORTLIST_SIZES,
    TEAM_KEY,
    VOTE_FEATURES,
    build_schema,
)
from podiumcast.model.balancing import balance_races
from podiumcast.model.classifier import PodiumModel, max_concurrent_fits
from podiumcast.model.inspection import compute_winner_contributions
from podiumcast.model.league_models import forecast_each_league
from podiumcast.model.podium_choice import assign_podium
from podiumcast.model.probabilities import (
    pick_winners,
    probability_breakdown,
    rank_by_probability,
    with_winner_text,
)
from podiumcast.model.settings import (
    FULL_SETTINGS,
    SCREENING_SETTINGS,
    BoostingSettings,
)
from podiumcast.operators.features import composite_score
from podiumcast.operators.labels import complete_labels, deduplicate_manual_podium
from podiumcast.operators.ranking import (
    check_shortlist_size,
    materialize_shortlists,
    top_n_per_season,
)
from podiumcast.operators.selection import (
    get_latest_season,
    filter_season,
    filter_before_season,
    union_by_name,
)
from podiumcast.plans.boards import BOARD_COLUMNS
from podiumcast.plans.features import feature_list
from podiumcast.plans.inputs import (
    model_stages,
    read_contenders,
    read_player_features,
    read_podium,
    read_teams,
    target_season,
)
from podiumcast.plans.labels import LABEL_SCHEMA
from podiumcast.plans.stored import (
    read_stored_features,
    stored_contenders,
    non_null_features,
)
from podiumcast.plans.training import fit_and_save
from podiumcast.scratch import materialize, output_folder
from podiumcast.session import run_concurrently
from podiumcast.sources.class_maps import load_class_map
from podiumcast.sources.sinks import (
    read_stored,
    quarantine_rows,
    write_csv,
    write_parquet,
)
from podiumcast.sources.tables import Source, read_table


def ranked_forecast(
    spark: SparkSession,
    source: Source,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
    model: str | None = None,
    class_map: str | None = None,
    features: str | None = None,
    labels: str | None = None,
) -> DataFrame:
    """Return a season's contenders with class probabilities and ``win_rank``, without writing reports.

    Loads the saved ``model`` if given; otherwise fits one on earlier seasons, using the class codes in
    the JSON file ``class_map``. If paths to stored ``features`` and ``labels`` are given, no input
    tables are read and the season defaults to the latest one with podium labels.
    """
    if features or labels:
        contenders = materialize(
            stored_contenders(spark, features, labels, top_n, season if model else None)
        )
        feature_cols = non_null_features(read_stored_features(spark, features))
        if season is None:
            season = get_latest_season(
                read_stored(spark, labels, LABEL_SCHEMA).filter(F.col("mvp_class") > 0)
            )
    else:
        season = target_season(spark, source, season)
        feature_cols = FEATURES
        contenders = read_contenders(
            spark, source, top_n, season=season if model else None
        )
    if model:
        fitted_model = PodiumModel.load(spark, model)
    else:
        class_codes = load_class_map(spark, class_map) if class_map else None
        fitted_model = PodiumModel.fit(
            filter_before_season(contenders, season),
            feature_cols,
            settings,
            class_codes,
        )
    forecast = fitted_model.predict_proba(
        filter_season(contenders, season).drop("mvp_class")
    )
    return rank_by_probability(forecast.select(*BOARD_COLUMNS, *PROBABILITY_COLUMNS))


def write_reports(ranked: DataFrame, output: str) -> DataFrame:
    """Write the contenders, ranking, picks and breakdown CSV reports and return the materialized forecast."""
    forecast = materialize(with_winner_text(ranked))
    ranking = forecast.select(
        *RACE_KEY, "win_rank", "player_id", "player_name", "p_winner_text"
    )
    reports = {
        "contenders": forecast.select(*BOARD_COLUMNS).orderBy(*RACE_KEY, "score_rank"),
        "ranking": ranking.orderBy(*RACE_KEY, "win_rank"),
        "picks": pick_winners(forecast).orderBy(*RACE_KEY),
        "breakdown": probability_breakdown(forecast),
    }
    run_concurrently(
        ranked.sparkSession,
        lambda name: write_csv(reports[name], f"{output}/{name}"),
        reports,
    )
    return forecast


def forecast_season(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
    model: str | None = None,
    class_map: str | None = None,
    features: str | None = None,
    labels: str | None = None,
) -> DataFrame:
    """Train on earlier seasons and rank the target season's contenders by win probability.

    Writes four CSV reports: contenders, ranking, picks and the probabilities of all four classes.
    Class probabilities sum to 1 per contender; win probabilities need not sum to 1 within a race.
    ``class_map`` is a JSON file of class codes. ``features`` and ``labels`` are paths to stored
    tables to use instead of the inputs.
    """
    artifact_paths = {
        "model": model,
        "class_map": class_map,
        "features": features,
        "labels": labels,
    }
    ranked = ranked_forecast(
        spark, source, season=season, top_n=top_n, settings=settings, **artifact_paths
    )
    return write_reports(ranked, output_folder(spark, output)).drop("composite_score")


def winner_pick(
    spark: SparkSession,
    source: Source,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
    model: str | None = None,
    class_map: str | None = None,
    features: str | None = None,
    labels: str | None = None,
) -> DataFrame:
    """Return the predicted award winner and their win probability for each league.

    See ``forecast_season`` for the options.
    """
    artifact_paths = {
        "model": model,
        "class_map": class_map,
        "features": features,
        "labels": labels,
    }
    return pick_winners(
        ranked_forecast(
            spark,
            source,
            season=season,
            top_n=top_n,
            settings=settings,
            **artifact_paths,
        )
    )


def predict_podium(
    spark: SparkSession,
    source: Source,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Predict each league's most likely podium, assigning each player at most one place.

    The player with the highest win probability may be placed second if that makes the podium more likely.
    """
    ranked = ranked_forecast(
        spark, source, season=season, top_n=top_n, settings=settings, model=model
    )
    return assign_podium(ranked.drop("composite_score", "win_rank"))


def forecast_before_vote(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Forecast the target season and all later ones from statistics only, before votes are available.

    The default model uses the votes that determine its labels. Here they are excluded from both the
    shortlist and the features. Races without votes are excluded from training, as they have no valid labels.
    """
    check_shortlist_size(top_n)
    output = output_folder(spark, output)
    target = target_season(spark, source, season)
    players = read_player_features(spark, source).withColumn(
        "box_score", composite_score(BOX_METRICS)
    )
    shortlist = top_n_per_season(
        players.drop(*VOTE_FEATURES), top_n, "box_score", "box_rank"
    )
    contenders = materialize_shortlists(
        shortlist.join(read_teams(spark, source), TEAM_KEY, "left")
    )

    races_with_votes = (
        read_table(spark, source, "award_votes").select(*RACE_KEY).distinct()
    )
    train_contenders = filter_before_season(contenders, target).join(
        races_with_votes, RACE_KEY, "left_semi"
    )
    train_df = materialize(
        complete_labels(train_contenders, read_podium(spark, source))
    )
    model = PodiumModel.fit(
        train_df, [*feature_list(exclude=VOTE_FEATURES), "box_score"], settings
    )
    model.save(spark, f"{output}/vote_free_model")

    forecast = rank_by_probability(
        model.predict_proba(contenders.filter(F.col("season") >= target))
    )
    columns = [*PLAYER_KEY, "box_rank", *PROBABILITY_COLUMNS, "win_rank"]
    return write_parquet(forecast.select(*columns), f"{output}/vote_free_forecast")


def forecast_from_manual_labels(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Forecast using manual labels instead of vote-derived ones, quarantining training rows with unknown classes."""
    output = output_folder(spark, output)
    target = target_season(spark, source, season)
    contenders = read_contenders(
        spark,
        source,
        top_n,
        deduplicate_manual_podium(read_table(spark, source, "manual_podium")),
    )
    train_df = filter_before_season(contenders, target)
    is_known_class = F.col("mvp_class").isin(CLASSES)
    quarantine_rows(
        train_df.filter(~is_known_class),
        f"{output}/unknown_classes",
        "training rows have an unknown class",
    )
    model = PodiumModel.fit(train_df.filter(is_known_class), FEATURES, settings)
    model.save(spark, f"{output}/manual_model")

    forecast = model.predict_proba(filter_season(contenders, target).drop("mvp_class"))
    return rank_by_probability(
        forecast.select(*PLAYER_KEY, model.size_column(), *PROBABILITY_COLUMNS)
    )


def per_league_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
) -> DataFrame:
    """Fit one model per league on that league's history and forecast its latest season with votes."""
    output = output_folder(spark, output)
    votes = read_table(spark, source, "award_votes")
    targets = votes.groupBy("league_id").agg(F.max("season").alias("target"))
    # Each window partition holds only one shortlist per season for a single league.
    league_window = Window.partitionBy("league_id")
    season = F.col("season")
    target = F.col("target")
    skip_reason = (
        F.when(target.isNull(), "no_ballots")
        .when(F.count_if(season < target).over(league_window) == 0, "no_history")
        .when(F.count_if(season == target).over(league_window) == 0, "no_contenders")
    )
    contenders = materialize(
        read_contenders(spark, source, top_n)
        .join(targets, "league_id", "full")
        .withColumns({"skip_reason": skip_reason, "is_target": season == target})
    )
    skipped_leagues = contenders.select("league_id", "skip_reason").dropna().distinct()
    quarantine_rows(
        skipped_leagues,
        f"{output}/skipped_leagues",
        "leagues cannot be forecast on their own",
    )

    eligible_contenders = contenders.filter(
        F.col("skip_reason").isNull() & (season <= target)
    )
    results = materialize(forecast_each_league(eligible_contenders, FEATURES, settings))
    failed_leagues = results.select("league_id", "error").dropna().distinct()
    quarantine_rows(
        failed_leagues, f"{output}/failed_leagues", "leagues' models failed"
    )
    forecast = rank_by_probability(
        results.filter(F.col("error").isNull()).drop("error")
    )
    return write_parquet(forecast, f"{output}/league_forecasts")


def shortlist_size_sweep(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    settings: BoostingSettings = SCREENING_SETTINGS,
) -> DataFrame:
    """Forecast a season at each shortlist size to show how sensitive the predicted winner is to it.

    Each size has its own model and checkpoint directory; a restart skips completed sizes.
    """
    contenders = read_contenders(spark, source, MAX_TOP_N)
    target = target_season(spark, source, season)
    stages = model_stages(spark, source, output_folder(spark, output))
    schema = build_schema(
        "top_n", *PLAYER_KEY, "score_rank", "n_train", *PROBABILITY_COLUMNS, "is_pick"
    )

    def compute_forecast(top_n: int) -> DataFrame:
        shortlist = contenders.filter(F.col("score_rank") <= top_n)
        model = PodiumModel.fit(
            filter_before_season(shortlist, target), FEATURES, settings
        )
        ranked = rank_by_probability(
            model.predict_proba(filter_season(shortlist, target))
        )
        is_pick = (F.col("win_rank") == 1).alias("is_pick")
        return ranked.select(
            "*", F.lit(top_n).alias("top_n"), model.size_column(), is_pick
        )

    def load_or_compute_forecast(top_n: int) -> DataFrame:
        scoped_stages = stages.depending_on((target, settings))
        return scoped_stages.table(
            f"size_sweep/size={top_n}", schema, lambda: compute_forecast(top_n)
        )

    return union_by_name(
        run_concurrently(
            spark,
            load_or_compute_forecast,
            SHORTLIST_SIZES,
            max_concurrent_fits(contenders),
        )
    )


def balance_podium_probabilities(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Rescale a forecast so that the probabilities for each podium place sum to 1 within each league."""
    ranked = ranked_forecast(
        spark, source, season=season, top_n=top_n, settings=settings, model=model
    )
    balanced = materialize(balance_races(ranked))
    unconverged_races = (
        balanced.filter(~F.col("converged")).select(*RACE_KEY).distinct()
    )
    quarantine_rows(
        unconverged_races,
        f"{output_folder(spark, output)}/unbalanced_leagues",
        "leagues did not converge",
    )
    return balanced.drop("converged")


def explain_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    season: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    settings: BoostingSettings = FULL_SETTINGS,
    model: str | None = None,
) -> DataFrame:
    """Decompose each contender's win probability into feature contributions.

    Returns one row per contender and feature. ``p_base`` (an average contender's win probability) plus
    the contender's contributions equals ``p_winner``; ``contribution_rank`` 1 has the largest magnitude.
    """
    contenders = read_contenders(spark, source, top_n)
    target = target_season(spark, source, season)
    model = model or fit_and_save(
        filter_before_season(contenders, target), output, settings
    )
    fitted_model = PodiumModel.load(spark, model)
    target_contenders = filter_season(contenders, target)
    ranked = rank_by_probability(fitted_model.predict_proba(target_contenders))
    contributions = ranked.select(*PLAYER_KEY, "player_name", "win_rank").join(
        compute_winner_contributions(fitted_model, model, target_contenders), PLAYER_KEY
    )
    magnitude_window = Window.partitionBy(*PLAYER_KEY).orderBy(
        F.abs("contribution").desc(), "feature"
    )
    return contributions.withColumn(
        "contribution_rank", F.row_number().over(magnitude_window)
    )
