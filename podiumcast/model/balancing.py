"""Forecast normalization, so that the probabilities of each podium place sum to 1 per race."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.columns import PLAYER_KEY, PODIUM_SIZE, PROBABILITY_COLUMNS, RACE_KEY
from podiumcast.functions.numbers import total

RAW_PROBABILITIES = ["raw_out", "raw_third", "raw_runner_up", "raw_winner"]
# Scaling cannot raise a probability of 0, so clip every class probability to this minimum.
RAW_FLOOR = 0.001
TOLERANCE = 1e-8
MAX_ITERATIONS = 20_000


def _fit_class_factors(races: pd.Series, max_sweeps: int) -> pd.DataFrame:
    """Fit per-class scaling factors for a batch of races by iterative proportional fitting.

    Each race is a flattened list of its contenders' probabilities. Smaller races are padded with
    masked rows and converged races are no longer updated, so races do not affect each other.
    """
    n_classes = len(PROBABILITY_COLUMNS)
    sizes = races.map(len).to_numpy() // n_classes
    valid_mask = np.arange(sizes.max()) < sizes[:, None]
    raw = np.ones((*valid_mask.shape, n_classes))
    raw[valid_mask] = np.concatenate(races.to_numpy()).reshape(-1, n_classes)
    target_marginals = np.ones((len(races), n_classes))
    target_marginals[:, 0] = sizes - PODIUM_SIZE

    factors = np.ones_like(target_marginals)
    unconverged = np.arange(len(races))
    for _ in range(max_sweeps):
        scaled = raw[unconverged] * factors[unconverged, None]
        normalized = (
            scaled
            / scaled.sum(axis=2, keepdims=True)
            * valid_mask[unconverged, :, None]
        )
        correction = target_marginals[unconverged] / normalized.sum(axis=1)
        factors[unconverged] *= correction
        unconverged = unconverged[np.abs(correction - 1).max(axis=1) > TOLERANCE]
        if not len(unconverged):
            break
    converged = ~np.isin(np.arange(len(races)), unconverged)
    return pd.DataFrame({"factors": list(factors), "converged": converged})


def balance_races(forecast: DataFrame, max_sweeps: int = MAX_ITERATIONS) -> DataFrame:
    """Rescale a shortlist forecast by one factor per contender and one per class.

    The resulting probabilities sum to 1 per contender and per podium place within a race. Races with
    at most ``PODIUM_SIZE`` contenders are dropped. ``converged`` indicates whether the constraints were met.
    """
    clipped = [
        F.greatest(name, F.lit(RAW_FLOOR)).alias(raw)
        for name, raw in zip(PROBABILITY_COLUMNS, RAW_PROBABILITIES)
    ]
    races = (
        forecast.groupBy(*RACE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("player_id", *clipped))).alias(
                "contenders"
            )
        )
        .where(F.size("contenders") > PODIUM_SIZE)
    )

    @F.pandas_udf("factors array<double>, converged boolean")
    def fit_factors(flat_probs: pd.Series) -> pd.DataFrame:
        return _fit_class_factors(flat_probs, max_sweeps)

    prob_matrix = F.transform(
        "contenders", lambda row: F.array(*[row[raw] for raw in RAW_PROBABILITIES])
    )
    fitted = races.withColumn("fit", fit_factors(F.flatten(prob_matrix)))
    scaled = [
        F.col(raw) * F.col("factors")[i] for i, raw in enumerate(RAW_PROBABILITIES)
    ]
    balanced = [
        (value / total(scaled)).alias(name)
        for value, name in zip(scaled, PROBABILITY_COLUMNS)
    ]
    return fitted.select(*RACE_KEY, "fit.*", F.inline("contenders")).select(
        *PLAYER_KEY, *RAW_PROBABILITIES, *balanced, "converged"
    )
