"""Test batched per-league boosting against a node-by-node reference implementation, using synthetic contenders."""

import numpy as np
import pandas as pd
import pytest

from podiumcast.columns import PROBABILITY_COLUMNS
from podiumcast.model import league_models
from podiumcast.model.settings import BoostingSettings

FAST_BOOSTING_SETTINGS = BoostingSettings(rounds=4, learning_rate=0.1)
_MIN_GAIN = 1e-12


def _predict_with_regression_tree(
    x_train: np.ndarray, target: np.ndarray, x_test: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a least-squares regression tree on ``x_train`` and ``target`` and return predictions for ``x_test``."""
    predictions = np.full(len(x_test), target.mean())
    if depth == 0 or len(x_test) == 0 or np.ptp(target) == 0:
        return predictions
    order = np.argsort(x_train, axis=0, kind="stable")
    sorted_values = np.take_along_axis(x_train, order, axis=0)
    left_size = np.arange(1, len(x_train))[:, None]
    left_residual_sum = np.cumsum(target[order] - target.mean(), axis=0)[:-1]
    gaps = np.diff(sorted_values, axis=0)
    gains = left_residual_sum**2 / (left_size * (len(x_train) - left_size)) * (gaps > 0)
    # Gains often tie on small training sets; the split with the widest relative gap is the most robust.
    relative_gaps = gaps / np.maximum(np.ptp(sorted_values, axis=0), _MIN_GAIN)
    split_idx, feature_idx = np.unravel_index(
        (gains + _MIN_GAIN * relative_gaps).argmax(), gains.shape
    )
    if gains[split_idx, feature_idx] > _MIN_GAIN:
        train_left = x_train[:, feature_idx] <= sorted_values[split_idx, feature_idx]
        test_left = (
            x_test[:, feature_idx]
            <= sorted_values[split_idx : split_idx + 2, feature_idx].mean()
        )
        for train_mask, test_mask in (
            (train_left, test_left),
            (~train_left, ~test_left),
        ):
            predictions[test_mask] = _predict_with_regression_tree(
                x_train[train_mask], target[train_mask], x_test[test_mask], depth - 1
            )
    return predictions


def _predict_with_boosted_trees(
    x_train: np.ndarray,
    is_positive: np.ndarray,
    x_test: np.ndarray,
    settings: BoostingSettings,
) -> np.ndarray:
    """Fit gradient-boosted trees with logistic loss and return positive-class probabilities for ``x_test``."""
    rng = np.random.default_rng(settings.seed)
    signed_labels = np.where(is_positive, 1.0, -1.0)
    x_all = np.vstack([x_train, x_test])
    margin = np.zeros(len(x_all))
    target = signed_labels
    weight = 1.0
    for _ in range(settings.rounds):
        sample_idx = rng.permutation(len(x_train))[
            : int(np.ceil(settings.subsample * len(x_train)))
        ]
        margin += weight * _predict_with_regression_tree(
            x_train[sample_idx], target[sample_idx], x_all, settings.max_depth
        )
        target = 2 * (signed_labels - np.tanh(margin[: len(x_train)]))
        weight = settings.learning_rate
    return (1 + np.tanh(margin[len(x_train) :])) / 2


def _class_chances(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, settings: BoostingSettings
) -> np.ndarray:
    x_train = np.stack(train_pdf["values"])
    x_test = np.stack(test_pdf["values"])
    labels = train_pdf["mvp_class"].to_numpy()
    probs = np.zeros((len(x_test), len(PROBABILITY_COLUMNS)))
    remaining_prob = np.ones(len(x_test))
    *stage_classes, last_class = np.unique(labels)[::-1]
    for mvp_class in stage_classes:
        stage_mask = labels <= mvp_class
        positive_prob = _predict_with_boosted_trees(
            x_train[stage_mask], labels[stage_mask] == mvp_class, x_test, settings
        )
        probs[:, mvp_class], remaining_prob = (
            remaining_prob * positive_prob,
            remaining_prob * (1 - positive_prob),
        )
    probs[:, last_class] = remaining_prob
    return probs


def _generate_leagues(n_leagues: int) -> pd.DataFrame:
    rng = np.random.default_rng(11)
    return pd.DataFrame(
        [
            {
                "league_id": league_id,
                "mvp_class": rng.integers(1 + league_id % 4),
                "is_target": i < 3,
                "values": rng.normal(size=6).round(1),
            }
            for league_id in range(n_leagues)
            for i in range(4 + league_id % 37)
        ]
    )


def test_batched_boosting_matches_per_league_probabilities():
    leagues_pdf = _generate_leagues(60)
    expected = [
        _class_chances(
            league_pdf[~league_pdf["is_target"]],
            league_pdf[league_pdf["is_target"]],
            FAST_BOOSTING_SETTINGS,
        )
        for _, league_pdf in leagues_pdf.groupby("league_id")
    ]
    assert league_models._predict_class_probabilities(
        leagues_pdf, FAST_BOOSTING_SETTINGS
    ) == pytest.approx(np.vstack(expected), abs=1e-12)


def test_split_search_count_does_not_scale_with_league_count(monkeypatch):
    calls = []
    original_best_splits = league_models._best_splits
    monkeypatch.setattr(
        league_models,
        "_best_splits",
        lambda *args: calls.append(1) or original_best_splits(*args),
    )
    league_models._predict_class_probabilities(
        _generate_leagues(400), FAST_BOOSTING_SETTINGS
    )
    assert 0 < len(calls) <= FAST_BOOSTING_SETTINGS.rounds * 37
