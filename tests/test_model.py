"""Model tests using synthetic contenders whose class is determined by a single feature."""

import math
from dataclasses import replace
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from podiumcast.columns import PLAYER_KEY, PROBABILITY_COLUMNS, RACE_KEY
from podiumcast.model.balancing import RAW_PROBABILITIES, balance_races
from podiumcast.model.classifier import PodiumModel
from podiumcast.model.inspection import (
    compute_split_gains,
    compute_winner_contributions,
)
from podiumcast.model.league_models import forecast_each_league
from podiumcast.model.metrics import accuracy, log_loss, loss_by_tree_count
from podiumcast.model.podium_choice import assign_podium
from podiumcast.model.probabilities import (
    decode_vectors,
    pick_winners,
    probability_breakdown,
    rank_by_probability,
)
from podiumcast.model.score_weights import fit_score_weights
from podiumcast.model.settings import BoostingSettings
from podiumcast.scratch import materialize
from tests.helpers import assert_rows, sorted_rows

FEATURE_NAMES = ["noise", "signal", "constant", "empty"]
FAST_BOOSTING_SETTINGS = BoostingSettings(rounds=3, max_depth=3, learning_rate=0.1)


@pytest.fixture(scope="module")
def rows(spark):
    """Return two leagues of 30 seasons each. A null signal indicates third place."""
    mvp_class = (F.col("id") % 4).cast("int")
    return materialize(
        spark.range(240, numPartitions=1).select(
            (F.col("id") / 120).cast("bigint").alias("league_id"),
            F.format_string("%02d", (F.col("id") % 120 / 4).cast("int")).alias(
                "season"
            ),
            F.col("id").alias("player_id"),
            mvp_class.alias("mvp_class"),
            F.rand(1).alias("noise"),
            F.when(mvp_class != 1, mvp_class * 10.0).alias("signal"),
            F.lit(1.0).alias("constant"),
            F.lit(None).cast("double").alias("empty"),
        )
    )


@pytest.fixture(scope="module")
def held_out(rows):
    return rows.where("season >= '25'")


@pytest.fixture(scope="module")
def model(rows):
    return PodiumModel.fit(
        rows.where("season < '25'"),
        FEATURE_NAMES,
        FAST_BOOSTING_SETTINGS,
        {0: 3, 1: 2, 2: 1, 3: 0},
    )


@pytest.fixture(scope="module")
def saved(spark, model, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    model.save(spark, path)
    return path


def test_classifies_held_out_rows_with_reversed_class_map(model, held_out):
    scored_df = model.predict_proba(held_out)
    assert scored_df.agg(accuracy()).first()[0] == 1
    assert np.sum(
        sorted_rows(scored_df, *PROBABILITY_COLUMNS), axis=1
    ) == pytest.approx(1)


def test_loaded_model_matches_original_with_reordered_columns_and_no_labels(
    spark, model, saved, held_out
):
    loaded_model = PodiumModel.load(spark, saved)
    assert replace(loaded_model, stages=[]) == replace(model, stages=[])
    reordered_df = held_out.select("player_id", *FEATURE_NAMES[::-1])
    columns = ["player_id", *PROBABILITY_COLUMNS]
    assert sorted_rows(
        loaded_model.predict_proba(reordered_df), *columns
    ) == sorted_rows(model.predict_proba(held_out), *columns)


def test_model_is_independent_of_cluster_size(spark, monkeypatch):
    train_df = materialize(
        spark.range(21_000).selectExpr(
            "id % 7 AS league_id",
            "'a' AS season",
            "id AS player_id",
            "rand(1) AS noise",
            "int(rand(2) * 2) AS mvp_class",
        )
    )
    trees = []
    for cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        (stage,) = PodiumModel.fit(
            train_df, ["noise"], replace(FAST_BOOSTING_SETTINGS, rounds=2)
        ).stages
        trees.append(stage.toDebugString.splitlines()[1:])
    assert trees[0] == trees[1]


def test_podium_assignment_maximizes_likelihood(spark):
    rng = np.random.default_rng(10)
    races = [
        rng.dirichlet([0.3] * 4, size) for size in (1, 2, 3, 4, 5, 10) for _ in range(5)
    ]
    races.append(np.tile([1.0, 0.0, 0.0, 0.0], (2, 1)))
    records = [
        (league_id, "a", player_id, *row)
        for league_id, race in enumerate(races)
        for player_id, row in enumerate(race.tolist())
    ]
    assigned_pdf = assign_podium(
        spark.createDataFrame(records, [*PLAYER_KEY, *PROBABILITY_COLUMNS])
    ).toPandas()
    for league_id, race in assigned_pdf.sort_values("player_id").groupby("league_id"):
        log_probs, podium_classes = (
            np.log(races[league_id].clip(min=1e-15)),
            [3, 2, 1][: len(race)],
        )
        gains = [
            (log_probs[assignment, podium_classes] - log_probs[assignment, 0]).sum()
            for assignment in permutations(range(len(race)), len(podium_classes))
        ]
        assert sorted(race["predicted_class"], reverse=True) == podium_classes + [0] * (
            len(race) - 3
        )
        assert log_probs[
            range(len(race)), race["predicted_class"]
        ].sum() == pytest.approx(log_probs[:, 0].sum() + max(gains))


def test_unseen_class_has_zero_probability(rows, held_out):
    two_class_model = PodiumModel.fit(
        rows.where("mvp_class IN (0, 2)"),
        FEATURE_NAMES,
        replace(FAST_BOOSTING_SETTINGS, rounds=1),
    )
    assert set(
        sorted_rows(two_class_model.predict_proba(held_out), "p_third", "p_winner")
    ) == {(0.0, 0.0)}
    one_class_model = PodiumModel.fit(
        rows.where("mvp_class = 1"), FEATURE_NAMES, FAST_BOOSTING_SETTINGS
    )
    assert set(
        sorted_rows(one_class_model.predict_proba(held_out), *PROBABILITY_COLUMNS)
    ) == {(0.0, 1.0, 0.0, 0.0)}
    assert loss_by_tree_count(one_class_model, held_out)[1] == pytest.approx(
        [-0.75 * math.log(1e-15)] * 3
    )


@pytest.mark.parametrize("features", [FEATURE_NAMES, ["constant", "empty"]])
def test_fits_on_two_rows_despite_empty_subsamples(rows, held_out, features):
    two_row_model = PodiumModel.fit(
        rows.where("player_id IN (0, 3)"),
        features,
        replace(FAST_BOOSTING_SETTINGS, rounds=8, subsample=0.2),
    )
    assert np.sum(
        sorted_rows(two_row_model.predict_proba(held_out), *PROBABILITY_COLUMNS), axis=1
    ) == pytest.approx(1)


def test_invalid_inputs_raise_descriptive_errors(spark, rows, model, tmp_path):
    with pytest.raises(ValueError, match="training set is empty"):
        PodiumModel.fit(rows.limit(0), FEATURE_NAMES)
    with pytest.raises(
        ValueError, match="60 training rows have a class that the class map lacks"
    ):
        PodiumModel.fit(rows, FEATURE_NAMES, class_map={1: 0, 2: 1, 3: 2})
    with pytest.raises(ValueError, match="lacks features of the model: signal"):
        model.predict_proba(rows.drop("signal"))
    with pytest.raises(FileNotFoundError, match="no complete model"):
        PodiumModel.load(spark, str(tmp_path))
    with pytest.raises(ValueError, match="subsample"):
        BoostingSettings(subsample=0)


def test_loss_curve_matches_models_trained_with_fewer_rounds(rows, model, held_out):
    two_round_model = PodiumModel.fit(
        rows.where("season < '25'"),
        FEATURE_NAMES,
        replace(FAST_BOOSTING_SETTINGS, rounds=2),
    )
    expected_losses = [
        fitted.predict_proba(held_out).agg(log_loss()).first()[0]
        for fitted in (two_round_model, model)
    ]
    n_rows, losses = loss_by_tree_count(model, held_out)
    assert (
        n_rows == 40
        and losses[1:] == pytest.approx(expected_losses)
        and losses[0] > losses[1] > losses[2]
    )


def test_only_predictive_feature_has_split_gain(spark, model, saved):
    gains = sorted_rows(compute_split_gains(spark, model, saved))
    assert [(position, name) for position, name, _ in gains] == list(
        enumerate(FEATURE_NAMES, start=1)
    )
    assert [name for _, name, gain in gains if gain > 1e-9] == ["signal"]


def test_only_predictive_feature_has_contributions(model, saved, held_out):
    contributions_pdf = compute_winner_contributions(model, saved, held_out).toPandas()
    assert set(
        contributions_pdf[contributions_pdf["contribution"].abs() > 1e-9]["feature"]
    ) == {"signal"}
    totals = (
        contributions_pdf.groupby("player_id")["contribution"].sum()
        + contributions_pdf["p_base"][0]
    )
    assert_rows(
        model.predict_proba(held_out).select("player_id", "p_winner"), totals.items()
    )


def test_league_models_train_independently_and_isolate_failures(rows):
    # League 1 has reversed labels, and league 2 has an invalid label.
    reversed_class = F.when(F.col("league_id") == 1, 3 - F.col("mvp_class")).otherwise(
        F.col("mvp_class")
    )
    invalid_df = rows.where("league_id = 0").withColumns(
        {"league_id": F.lit(2), "mvp_class": F.lit(9)}
    )
    leagues_df = rows.withColumn("mvp_class", reversed_class).union(invalid_df)
    forecast_df = forecast_each_league(
        leagues_df.withColumn("is_target", F.col("season") == "29"),
        FEATURE_NAMES,
        FAST_BOOSTING_SETTINGS,
    )
    forecast_df = materialize(forecast_df.join(leagues_df, PLAYER_KEY))
    accuracy_df = (
        forecast_df.where("error IS NULL")
        .groupBy("league_id", "n_train")
        .agg(accuracy())
    )
    assert sorted_rows(accuracy_df) == [(0, 116, 1.0), (1, 116, 1.0)]
    assert set(sorted_rows(forecast_df.where("error IS NOT NULL"), "league_id")) == {
        (2,)
    }


def test_league_model_matches_pooled_model_on_single_league(rows):
    full_sample_settings = replace(FAST_BOOSTING_SETTINGS, subsample=1.0)
    noisy_signal = F.when(F.col("player_id") % 7 == 0, 20.0).otherwise(F.col("signal"))
    league_df = rows.where("league_id = 0").withColumns(
        {"signal": noisy_signal, "is_target": F.col("season") == "29"}
    )
    pooled_model = PodiumModel.fit(
        league_df.where("NOT is_target"), ["signal"], full_sample_settings
    )
    columns = ["player_id", *PROBABILITY_COLUMNS]
    assert_rows(
        forecast_each_league(league_df, ["signal"], full_sample_settings).select(
            columns
        ),
        sorted_rows(pooled_model.predict_proba(league_df.where("is_target")), *columns),
    )


def test_picks_highest_win_probability_even_below_fifty_percent(spark):
    predictions = [
        (3, "Ann", 0.6, 0.0, 0.0, 0.4),
        (2, "Ann", 0.6, 0.0, 0.0, 0.4),
        (1, "Bo", 0.0, 0.1, 0.9, 0.0),
    ]
    columns = [*PLAYER_KEY, "player_name", *PROBABILITY_COLUMNS]
    ranked_df = rank_by_probability(
        spark.createDataFrame([(1, "a", *row) for row in predictions], columns)
    )
    assert sorted_rows(pick_winners(ranked_df)) == [
        (1, "a", 3, 2, "Ann", 0.4, "40.0% chance")
    ]
    breakdown = probability_breakdown(ranked_df).collect()
    assert [row["player_id"] for row in breakdown] == [2, 3, 1]
    assert (breakdown[2]["P(Runner-up)"], breakdown[2]["P(3rd)"]) == ("90.0%", "10.0%")


def test_decodes_probability_vectors_with_each_one_to_one_class_map(spark):
    class_maps = {
        "same": [0, 1, 2, 3],
        "reversed": [3, 2, 1, 0],
        "shared": [0, 0, 0, 1],
        "short": [0, 1, 2],
    }
    entries = [
        (name, *entry)
        for name, codes in class_maps.items()
        for entry in enumerate(codes)
    ]
    vectors = [(1, "a", 1, [0.4, 0.3, 0.2, 0.1]), (1, "a", 2, [0.0, 0.25, 0.25, 0.5])]
    decoded_df = decode_vectors(
        spark.createDataFrame(vectors, [*PLAYER_KEY, "probabilities"]),
        spark.createDataFrame(entries, "map_name string, mvp_class int, mvp_enc int"),
    )
    assert sorted_rows(decoded_df.drop(*RACE_KEY)) == [
        ("reversed", 1, 0.1, 0.2, 0.3, 0.4, 1, "40.0%"),
        ("reversed", 2, 0.5, 0.25, 0.25, 0.0, 2, "0.0%"),
        ("same", 1, 0.4, 0.3, 0.2, 0.1, 2, "10.0%"),
        ("same", 2, 0.0, 0.25, 0.25, 0.5, 1, "50.0%"),
    ]


def test_balancing_scales_rows_and_columns_to_target_marginals(spark):
    rng = np.random.default_rng(8)
    races = {size: rng.dirichlet([0.2] * 4, size) for size in (3, 4, 5, 10)}
    races[6] = np.tile([0.0, 0.0, 0.0, 1.0], (6, 1))
    records = [
        (size, "a", player_id, *row)
        for size, race in races.items()
        for player_id, row in enumerate(race.tolist())
    ]
    forecast_df = spark.createDataFrame(records, [*PLAYER_KEY, *PROBABILITY_COLUMNS])

    balanced_pdf = balance_races(forecast_df).toPandas()
    assert (
        set(balanced_pdf["league_id"]) == {4, 5, 6, 10}
        and balanced_pdf["converged"].all()
    )
    for size, race in balanced_pdf.sort_values("player_id").groupby("league_id"):
        probs = race[PROBABILITY_COLUMNS].to_numpy()
        raw_probs = race[RAW_PROBABILITIES].to_numpy()
        assert raw_probs == pytest.approx(races[size].clip(min=0.001))
        assert probs.sum(axis=1) == pytest.approx(1) and probs.sum(
            axis=0
        ) == pytest.approx([size - 3, 1, 1, 1])
        assert np.linalg.matrix_rank(probs / raw_probs, tol=1e-8) == 1
    assert (False,) in sorted_rows(
        balance_races(forecast_df, max_sweeps=1), "converged"
    )


def test_score_weights_maximize_regularized_log_likelihood(spark):
    rng = np.random.default_rng(9)
    players_pdf = pd.DataFrame(rng.random((300, 2)), columns=["a", "b"])
    players_pdf = players_pdf.assign(league_id=np.arange(300) // 10, season="a")
    latent_score = 3 * players_pdf["a"] - players_pdf["b"] + rng.normal(0, 0.3, 300)
    players_pdf["won"] = (
        latent_score == latent_score.groupby(players_pdf["league_id"]).transform("max")
    ) & (players_pdf["league_id"] > 0)

    def objective(weights: np.ndarray) -> float:
        labelled_pdf = players_pdf[players_pdf["league_id"] > 0]
        score = labelled_pdf[["a", "b"]] @ weights
        log_sum_exp = np.log(
            np.exp(score).groupby([labelled_pdf[key] for key in RACE_KEY]).sum()
        )
        return (
            score[labelled_pdf["won"]].mean()
            - log_sum_exp.mean()
            - 0.001 * weights @ weights
        )

    players_df = materialize(spark.createDataFrame(players_pdf))
    fit = fit_score_weights(players_df, ["a", "b"], 0.001)
    assert fit.converged and fit.n_races == 29
    for perturbation in 1e-4 * np.vstack([np.eye(2), -np.eye(2)]):
        assert objective(np.array(fit.weights)) > objective(fit.weights + perturbation)
    assert fit_score_weights(players_df.where("NOT won"), ["a", "b"], 0.001)[:2] == (
        [0.0, 0.0],
        0,
    )
