"""Hyperparameters for the gradient-boosted trees."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BoostingSettings:
    rounds: int = 100
    max_depth: int = 5
    learning_rate: float = 0.01
    subsample: float = 0.6
    seed: int = 0

    def __post_init__(self):
        if self.rounds < 1 or self.max_depth < 1:
            raise ValueError("rounds and max_depth must be at least 1.")
        if not (0 < self.learning_rate <= 1 and 0 < self.subsample <= 1):
            raise ValueError(
                "learning_rate and subsample must be above 0 and at most 1."
            )


# Single-model jobs train for all rounds. The first tree has full weight and already determines most
# rankings, so jobs that compare several models, or fit one per season, default to fewer rounds.
FULL_SETTINGS = BoostingSettings()
SCREENING_SETTINGS = BoostingSettings(rounds=25)
BACKTEST_SETTINGS = BoostingSettings(rounds=10)
