"""The model jobs from end to end: the right rows, sound probabilities, and picks that hold up.

One fit has the full length; the others are short to save time.
"""

import inspect
import json
import math

import numpy as np
import pandas as pd
import pytest

from podiumcast.columns import (
    FEATURES,
    PLAYER_KEY,
    PROBABILITY_COLUMNS,
    RACE_KEY,
    VOTE_FEATURES,
)
from podiumcast.jobs import JOBS
from podiumcast.model.classifier import PodiumModel
from podiumcast.model.settings import FULL_SETTINGS, BoostingSettings
from podiumcast.plans import evaluation, forecasts, steps, training
from podiumcast.plans.inputs import TYPED_TABLES
from podiumcast.plans.inputs_sql import RANKED_PLAYERS
from podiumcast.plans.labels_sql import MANUAL_LABELS
from tests.helpers import assert_rows, input_rows, sorted_rows, run_sql, write_tables

FAST_SETTINGS = BoostingSettings(rounds=2)
SEASONS = ["2020-21", "2021-22", "2022-23", "2023-24", "2024-25"]
TARGET = "2023-24"


@pytest.fixture(scope="module")
def source(medium, tmp_path_factory) -> str:
    """The last five seasons, which keeps the number of fits in a backtest low."""
    names = [*TYPED_TABLES, "manual_podium"]
    tables = {
        name: [row for row in input_rows(medium, name) if row["season"] in SEASONS]
        for name in names
    }
    return write_tables(tmp_path_factory.mktemp("recent"), **tables)


@pytest.fixture(scope="module")
def players(source) -> pd.DataFrame:
    return run_sql(source, RANKED_PLAYERS).to_pandas()


@pytest.fixture(scope="module")
def board(players) -> pd.DataFrame:
    return players.query("score_rank <= 5")


@pytest.fixture(scope="module")
def history(board) -> pd.DataFrame:
    return board.query("season < @TARGET")


@pytest.fixture(scope="module")
def contenders(board) -> pd.DataFrame:
    return board.query("season == @TARGET")


@pytest.fixture(scope="module")
def trained(spark, source, tmp_path_factory):
    output = tmp_path_factory.mktemp("trained")
    return (
        output,
        training.train_award_model(
            spark, source, output, settings=FAST_SETTINGS
        ).toPandas(),
    )


@pytest.fixture(scope="module")
def model(trained) -> str:
    return f"{trained[0]}/model"


@pytest.fixture
def forbid_fitting(monkeypatch):
    return lambda: monkeypatch.setattr(
        PodiumModel, "fit", lambda *_: pytest.fail("A model was fitted again")
    )


def keys(rows: pd.DataFrame, *others: str) -> list[tuple]:
    return sorted(rows[[*PLAYER_KEY, *others]].itertuples(index=False, name=None))


def check_forecast(forecast: pd.DataFrame, expected: pd.DataFrame) -> None:
    shared = [
        name for name in ("mvp_class", "score_rank", "box_rank") if name in forecast
    ]
    assert keys(forecast, *shared) == keys(expected, *shared)
    chances = forecast[PROBABILITY_COLUMNS].to_numpy()
    assert chances.min() >= 0 and chances.sum(axis=1) == pytest.approx(1)
    if "win_rank" in forecast:
        ordered = forecast.sort_values(
            ["p_winner", "player_id"], ascending=[False, True]
        )
        assert (ordered.groupby(RACE_KEY).cumcount() + 1 == ordered["win_rank"]).all()


def winner_accuracy(forecast: pd.DataFrame, truth: pd.DataFrame) -> float:
    return (
        forecast.merge(truth.query("mvp_class == 3")[PLAYER_KEY])["win_rank"] == 1
    ).mean()


def classification_accuracy(forecast: pd.DataFrame) -> float:
    return (
        forecast[PROBABILITY_COLUMNS].to_numpy().argmax(axis=1) == forecast["mvp_class"]
    ).mean()


def test_training_uses_earlier_seasons_and_saves_the_feature_list(trained, history):
    output, scored = trained
    check_forecast(scored, history)
    assert classification_accuracy(scored) >= 0.75
    description = json.loads((output / "model/model.json").read_text())
    assert description["features"] == FEATURES and description["n_train"] == len(
        history
    )


def test_season_forecast_and_its_reports(spark, source, contenders, tmp_path):
    forecast = forecasts.forecast_season(
        spark, source, tmp_path, settings=FAST_SETTINGS
    ).toPandas()
    check_forecast(forecast, contenders)
    assert winner_accuracy(forecast, contenders) >= 0.75
    assert forecast["p_winner_text"].tolist() == [
        f"{chance:.1%}" for chance in forecast["p_winner"]
    ]
    for name, rank in [
        ("contenders", "score_rank"),
        ("ranking", "win_rank"),
        ("breakdown", "win_rank"),
    ]:
        report = pd.concat(map(pd.read_csv, sorted((tmp_path / name).glob("*.csv"))))
        assert (
            report["player_id"].tolist()
            == forecast.sort_values([*RACE_KEY, rank])["player_id"].tolist()
        )


def test_the_first_season_cannot_be_forecast(spark, source):
    with pytest.raises(ValueError, match="no earlier season"):
        forecasts.forecast_season(spark, source, season=SEASONS[0])


def test_pick_breakdown_balance_and_explanation_agree_with_the_forecast(
    spark, source, model
):
    forecast = forecasts.ranked_forecast(spark, source, model=model).toPandas()
    picks = forecasts.winner_pick(spark, source, model=model).toPandas()
    assert keys(picks, "p_winner") == keys(forecast.query("win_rank == 1"), "p_winner")
    breakdown = steps.forecast_breakdown(spark, source, model=model).toPandas()
    assert keys(breakdown, "win_rank") == keys(forecast, "win_rank")

    balanced = forecasts.balance_podium_probabilities(
        spark, source, model=model
    ).toPandas()
    assert keys(balanced, "raw_winner") == keys(forecast, "p_winner")
    assert balanced.groupby("league_id")[
        PROBABILITY_COLUMNS[1:]
    ].sum().to_numpy() == pytest.approx(1)

    parts = forecasts.explain_forecast(spark, source, model=model).toPandas()
    totals = parts.groupby([*PLAYER_KEY, "p_base"], as_index=False)[
        "contribution"
    ].sum()
    assert len(parts) == len(forecast) * len(FEATURES)
    assert_rows(
        keys(totals.eval("p_winner = p_base + contribution"), "p_winner"),
        keys(forecast, "p_winner"),
    )


def test_likeliest_classes_from_stored_features_alone(
    spark, trained, model, board, tmp_path
):
    result = training.likeliest_classes(
        spark, {}, tmp_path, model=model, features=f"{trained[0]}/model_features"
    )
    choices = result.toPandas().sort_values([*PLAYER_KEY, "choice_no"])
    chances = choices["probability"].to_numpy().reshape(-1, 3)
    assert (np.diff(chances) <= 0).all() and chances.sum(axis=1).min() >= 0.75
    first = choices.query("choice_no == 1").merge(board)
    assert (
        len(first) == len(board)
        and (first["predicted_class"] == first["mvp_class"]).mean() >= 0.75
    )
    assert len(list((tmp_path / "predictions").glob("season_folder=*"))) == len(SEASONS)


def test_the_model_relies_most_on_the_votes(spark, source):
    shares = (
        training.feature_importance(spark, source, settings=FAST_SETTINGS)
        .toPandas()
        .sort_values("feature_no")
    )
    assert shares["feature"].tolist() == FEATURES and shares[
        "importance"
    ].sum() == pytest.approx(1)
    ranked = shares.sort_values("importance_rank")
    assert (
        ranked["importance"].is_monotonic_decreasing
        and ranked["feature"].iloc[0] in VOTE_FEATURES
    )


def test_all_contenders_get_the_chances_of_the_trained_model(
    spark, source, trained, board
):
    scored = steps.contender_probabilities(
        spark, source, settings=FAST_SETTINGS
    ).toPandas()
    check_forecast(scored, board)
    assert_rows(
        keys(scored.query("trained_on"), *PROBABILITY_COLUMNS),
        keys(trained[1], *PROBABILITY_COLUMNS),
    )
    assert classification_accuracy(scored.query("season == @TARGET")) >= 0.65


def test_the_fit_per_class_is_that_of_the_trained_model(spark, source, trained):
    expected = [
        (
            mvp_class,
            len(rows),
            -np.log(rows[PROBABILITY_COLUMNS[mvp_class]]).mean(),
            classification_accuracy(rows),
        )
        for mvp_class, rows in trained[1].groupby("mvp_class")
    ]
    assert_rows(steps.training_fit(spark, source, settings=FAST_SETTINGS), expected)


def test_only_jobs_with_many_models_default_to_shorter_fits():
    assert FULL_SETTINGS == BoostingSettings(
        rounds=100, max_depth=5, learning_rate=0.01, subsample=0.6
    )
    defaults = {
        name: inspect.signature(job).parameters.get("settings")
        for name, job in JOBS.items()
    }
    assert {
        name
        for name, settings in defaults.items()
        if settings and settings.default != FULL_SETTINGS
    } == {
        "walk_forward_backtest",
        "historical_accuracy",
        "cross_validate_model",
        "forecast_calibration",
        "tune_model",
        "shortlist_size_sweep",
    }


def test_the_full_model_predicts_most_podium_places(spark, source, contenders):
    podium = forecasts.predict_podium(spark, source).toPandas()
    check_forecast(podium, contenders)
    assert (
        podium.merge(contenders.query("mvp_class > 0"))
        .eval("predicted_class == mvp_class")
        .mean()
        >= 0.6
    )


def test_stored_tables_and_another_class_map_give_the_same_pick(
    spark, source, trained, model, tmp_path
):
    (tmp_path / "map.json").write_text('{"0": 3, "1": 2, "2": 1, "3": 0}')
    stored = {
        "features": f"{trained[0]}/model_features",
        "labels": f"{trained[0]}/model_labels",
    }
    expected = sorted_rows(forecasts.winner_pick(spark, source, model=model))
    assert_rows(forecasts.winner_pick(spark, {}, model=model, **stored), expected)
    assert_rows(
        forecasts.winner_pick(
            spark,
            {},
            settings=FAST_SETTINGS,
            class_map=f"{tmp_path}/map.json",
            **stored,
        ),
        expected,
    )


def test_a_forecast_before_the_vote_ignores_that_vote(spark, source, players, tmp_path):
    forecast = forecasts.forecast_before_vote(
        spark, source, tmp_path, settings=FAST_SETTINGS
    )
    check_forecast(
        forecast.toPandas(), players.query("box_rank <= 5 and season >= @TARGET")
    )
    assert not set(
        json.loads((tmp_path / "vote_free_model/model.json").read_text())["features"]
    ) & set(VOTE_FEATURES)

    tables = {name: input_rows(source, name) for name in TYPED_TABLES}
    for row in tables["award_votes"]:
        if row["season"] == TARGET:
            row["vote_points"] = row["vote_first"] = row["player_id"] % 97
    recounted = write_tables(tmp_path / "recounted", **tables)
    assert_rows(
        forecasts.forecast_before_vote(spark, recounted, settings=FAST_SETTINGS),
        sorted_rows(forecast),
    )


def test_statistics_alone_pick_many_winners(spark, large):
    winners = run_sql(
        large, f"SELECT * FROM ({RANKED_PLAYERS}) WHERE mvp_class = 3 AND box_rank <= 5"
    ).to_pandas()
    forecast = forecasts.forecast_before_vote(
        spark, large, settings=FAST_SETTINGS
    ).toPandas()
    assert (
        len(winners.query("season == @TARGET")) >= 50
        and winner_accuracy(forecast, winners) >= 0.4
    )


def test_hand_made_labels_of_unknown_classes_are_quarantined(
    spark, source, history, contenders, tmp_path
):
    forecast = forecasts.forecast_from_manual_labels(
        spark, source, tmp_path, settings=FAST_SETTINGS
    ).toPandas()
    typed = run_sql(source, MANUAL_LABELS).to_pandas()
    is_known = history[PLAYER_KEY].merge(typed)["mvp_class"].between(0, 3)
    check_forecast(forecast, contenders)
    assert (
        set(forecast["n_train"]) == {is_known.sum()}
        and winner_accuracy(forecast, typed) >= 0.4
    )
    assert (
        spark.read.parquet(f"{tmp_path}/unknown_classes").count() == (~is_known).sum()
    )


def test_each_league_is_forecast_from_its_own_history(spark, medium, tmp_path):
    targets = (
        "(SELECT league_id, max(season) AS target FROM award_votes GROUP BY league_id)"
    )
    sql = f"SELECT * FROM ({RANKED_PLAYERS}) JOIN {targets} USING (league_id) WHERE score_rank <= 5"
    board = run_sql(medium, sql).to_pandas()
    sizes = board.query("season < target").groupby("league_id").size().rename("n_train")
    expected = board.query("season == target").merge(sizes.reset_index())

    forecast = forecasts.per_league_forecast(spark, medium, tmp_path).toPandas()
    check_forecast(forecast, expected)
    assert keys(forecast, "n_train") == keys(expected, "n_train")
    assert winner_accuracy(forecast.query("n_train >= 40"), expected) >= 0.6
    skipped = spark.read.parquet(f"{tmp_path}/skipped_leagues").toPandas()
    assert set(board["league_id"]) - set(forecast["league_id"]) <= set(
        skipped["league_id"]
    )


def test_the_sweep_covers_every_size_and_resumes(
    spark, source, players, tmp_path, forbid_fitting
):
    one_tree = BoostingSettings(rounds=1)
    sweep = forecasts.shortlist_size_sweep(
        spark, source, tmp_path, settings=one_tree
    ).toPandas()
    assert set(sweep["top_n"]) == set(range(3, 11))
    for top_n, forecast in sweep.groupby("top_n"):
        shortlist = players[players["score_rank"] <= top_n]
        check_forecast(forecast, shortlist.query("season == @TARGET"))
        assert set(forecast["n_train"]) == {(shortlist["season"] < TARGET).sum()}
        assert set(forecast.groupby("league_id")["is_pick"].sum()) == {1}
        assert (
            forecast.merge(players.query("mvp_class == 3")[PLAYER_KEY])[
                "is_pick"
            ].mean()
            >= 0.75
        )
    forbid_fitting()
    assert forecasts.shortlist_size_sweep(
        spark, source, tmp_path, settings=one_tree
    ).count() == len(sweep)


def test_backtest_and_its_accuracy(
    spark, source, players, board, tmp_path, forbid_fitting
):
    backtest = evaluation.walk_forward_backtest(
        spark, source, tmp_path, settings=FAST_SETTINGS
    ).toPandas()
    check_forecast(backtest, board[board["season"].isin(SEASONS[1:-1])])
    assert winner_accuracy(backtest.query("n_train >= 100"), board) >= 0.8
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/skipped_seasons")) == [
        (SEASONS[0],)
    ]

    forbid_fitting()
    expected = []
    for season, forecast in backtest.groupby("season"):
        ranks = forecast.query("mvp_class == 3")["win_rank"]
        n_train = (board["season"] < season).sum()
        n_races = len(players.query("mvp_class == 3 and season == @season"))
        hits = (ranks == 1).sum()
        expected.append(
            (
                season,
                n_train,
                n_races,
                len(ranks),
                hits,
                (ranks <= 3).sum(),
                hits / n_races,
            )
        )
    assert_rows(
        evaluation.historical_accuracy(spark, source, tmp_path, settings=FAST_SETTINGS),
        expected,
    )


def test_cross_validation_holds_whole_seasons_out(spark, source, history, tmp_path):
    folds = evaluation.cross_validate_model(
        spark, source, tmp_path, folds=2, settings=FAST_SETTINGS
    ).toPandas()
    check_forecast(folds, history)
    assert set(zip(folds["season"], folds["fold"])) == set(zip(SEASONS, [0, 1, 0]))
    assert (
        folds["n_train"] == len(folds) - folds.groupby("fold")["fold"].transform("size")
    ).all()
    assert classification_accuracy(folds) >= 0.65

    of_truth = folds[PROBABILITY_COLUMNS].to_numpy()[
        np.arange(len(folds)), folds["mvp_class"]
    ]
    losses = pd.Series(-np.log(of_truth)).groupby(folds["fold"]).mean()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/fold_scores").select("fold", "log_loss"),
        losses.items(),
    )
    assert spark.read.parquet(f"{tmp_path}/confusion").toPandas()[
        "n_rows"
    ].sum() == len(folds)


def test_calibration_bins_hold_every_row_once_per_class(spark, source, history):
    bins = (
        evaluation.forecast_calibration(spark, source, settings=FAST_SETTINGS)
        .toPandas()
        .sort_values("bin_no")
    )
    assert len(bins) == 40 and set(bins.groupby("mvp_class")["n_rows"].sum()) == {
        len(history)
    }
    assert set(zip(bins["mvp_class"], bins["class_total"])) == set(
        history["mvp_class"].value_counts().items()
    )
    filled = bins.dropna()
    assert (np.floor(filled["mean_probability"] * 10) == filled["bin_no"]).all()
    shares = filled.query("mvp_class == 3")["observed_share"]
    assert shares.iloc[-1] > shares.iloc[0]


def test_tuning_keeps_the_best_trial_and_resumes(
    spark, source, history, tmp_path, forbid_fitting
):
    trials = (
        evaluation.tune_model(spark, source, tmp_path, settings=FAST_SETTINGS)
        .toPandas()
        .sort_values("log_loss")
    )
    n_valid = (history["season"] == SEASONS[2]).sum()
    assert set(zip(trials["n_train"], trials["n_valid"])) == {
        (len(history) - n_valid, n_valid)
    }
    assert trials["is_best"].tolist() == [True, False, False, False]
    best = trials.iloc[0]
    saved = json.loads((tmp_path / "tuned_model/model.json").read_text())
    assert best["log_loss"] < math.log(4) and saved["n_train"] == len(history)
    assert saved["settings"]["learning_rate"] == best["learning_rate"]
    forbid_fitting()
    assert evaluation.tune_model(
        spark, source, tmp_path, settings=FAST_SETTINGS
    ).count() == len(trials)


def test_loss_falls_along_the_curve(spark, source, history, contenders):
    shallow = BoostingSettings(rounds=12, max_depth=2)
    curve = evaluation.boosting_loss_curve(spark, source, settings=shallow).toPandas()
    assert curve[["rounds", "n_train", "n_test"]].values.tolist() == [
        [length, len(history), len(contenders)] for length in (10, 12)
    ]
    assert curve["train_loss"][1] < curve["train_loss"][0] and curve[
        "test_loss"
    ].max() < math.log(4)


def test_composite_weights_leave_no_gradient(spark, source, players, tmp_path):
    fitted = (
        training.fit_composite_weights(spark, source, tmp_path)
        .toPandas()
        .set_index("feature")
    )
    decided = players[players.groupby(RACE_KEY)["mvp_class"].transform("max") == 3]
    x = decided[fitted.index].fillna({"w_pct": 0.5}).fillna(0).clip(0, 1)
    strength = np.exp(x @ fitted["weight"])
    race_strength = strength.groupby(decided.groupby(RACE_KEY).ngroup()).transform(
        "sum"
    )
    surprise = (decided["mvp_class"] == 3) - strength / race_strength
    (n_races,) = set(fitted["n_races"])
    assert n_races == decided.groupby(RACE_KEY).ngroups
    assert (surprise @ x / n_races - 0.002 * fitted["weight"]).abs().max() < 1e-9
    assert json.loads((tmp_path / "weight_fit.json").read_text())["converged"]
