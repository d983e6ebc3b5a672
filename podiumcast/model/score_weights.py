"""Fit the weights of a linear score to past winners using a conditional logit model over races."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.columns import RACE_KEY

_GRADIENT_TOLERANCE = 1e-11
_NUMERIC_TOLERANCE = 1e-12


class WeightFit(NamedTuple):
    weights: list[float]
    n_races: int
    passes: int
    converged: bool


class _Evaluation(NamedTuple):
    n_races: int
    objective: float
    gradient: np.ndarray
    curvature: np.ndarray

    @property
    def is_optimal(self) -> bool:
        return bool(np.abs(self.gradient).max() < _GRADIENT_TOLERANCE)


def _evaluate_objective(
    df: DataFrame, features: Sequence[str], weights: np.ndarray, penalty: float
) -> _Evaluation:
    """Compute the objective and its derivatives in one pass, using map-side aggregation for all sums."""
    feature_pairs = list(combinations_with_replacement(range(len(features)), 2))
    # Features lie in [0, 1], so this is an upper bound on the score. Subtracting it prevents overflow in exp.
    max_score = weights.clip(min=0).sum()
    score_expr = " + ".join(
        f"{name} * {weight:.17e}" for name, weight in zip(features, weights)
    )
    race_aggs = [
        f"ln(sum(strength)) + {max_score:.17e} AS log_total",
        *[
            f"max({name}) FILTER (WHERE won) AS won_{i}"
            for i, name in enumerate(features)
        ],
        *[
            f"sum(strength * {name}) / sum(strength) AS mean_{i}"
            for i, name in enumerate(features)
        ],
        *[
            f"sum(strength * {features[i]} * {features[j]}) / sum(strength) AS mean_{i}_{j}"
            for i, j in feature_pairs
        ],
    ]
    strengths_df = df.withColumn(
        "strength", F.expr(f"exp({score_expr} - {max_score:.17e})")
    )
    races_df = (
        strengths_df.groupBy(*RACE_KEY)
        .agg(*map(F.expr, race_aggs))
        .filter("won_0 IS NOT NULL")
    )

    def build_avg_array(terms: Iterable[str]) -> str:
        return f"array({', '.join(f'avg({term})' for term in terms)})"

    n_races, log_total, winner_features, expected_features, covariances = (
        races_df.selectExpr(
            "count(*)",
            "avg(log_total)",
            build_avg_array(f"won_{i}" for i in range(len(features))),
            build_avg_array(f"mean_{i}" for i in range(len(features))),
            build_avg_array(
                f"mean_{i}_{j} - mean_{i} * mean_{j}" for i, j in feature_pairs
            ),
        ).first()
    )

    curvature = 2 * penalty * np.eye(len(features))
    if not n_races:
        return _Evaluation(0, 0.0, np.zeros(len(features)), curvature)
    for (i, j), covariance in zip(feature_pairs, covariances):
        curvature[i, j] = curvature[j, i] = curvature[i, j] + covariance
    objective = weights @ winner_features - log_total - penalty * weights @ weights
    return _Evaluation(
        n_races,
        objective,
        np.subtract(winner_features, expected_features) - 2 * penalty * weights,
        curvature,
    )


def fit_score_weights(
    df: DataFrame, features: Sequence[str], penalty: float, max_passes: int = 60
) -> WeightFit:
    """Fit weights so that a softmax over each race's scores best predicts the ``won`` column.

    Features must lie in [0, 1]; races without a winner are ignored. The L2 penalty makes the
    objective strictly concave, so Newton's method with step halving converges to the unique
    optimum in about ten passes.
    """
    weights = np.zeros(len(features))
    best = _evaluate_objective(df, features, weights, penalty)
    passes = 1
    step_size = 1.0
    while not best.is_optimal and passes < max_passes:
        trial_weights = weights + step_size * np.linalg.solve(
            best.curvature, best.gradient
        )
        trial = _evaluate_objective(df, features, trial_weights, penalty)
        passes = passes + 1
        if trial.objective >= best.objective - _NUMERIC_TOLERANCE:
            weights = trial_weights
            best = trial
            step_size = 1.0
        else:
            step_size /= 2
    return WeightFit(weights.tolist(), best.n_races, passes, best.is_optimal)
