"""Estimate the accuracy of labelling rules from their agreement alone, using expectation-maximisation.

Each document has a latent label, good or bad. Votes are conditionally independent given that label, and
each rule has separate accuracies on good and bad documents. Abstentions contribute no evidence.
"""

from dataclasses import dataclass

import numpy as np

KEEP, ABSTAIN, REJECT = 1, 0, -1

# Priors, weighted by a pseudo-count of documents. Each rule checks for a single defect, so it passes
# nearly all good documents and also many that are bad for other reasons.
_PRIOR_WEIGHT = 20
_PRIOR_GOOD_RATE = 0.85
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.35
# Cap the estimated accuracy because rules are never fully independent.
_MAX_ACCURACY = 0.995
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def evidence(self, vote: int) -> np.ndarray:
        """Return each rule's log-likelihood ratio (good versus bad) for the given vote."""
        if vote == KEEP:
            return np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        return np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of votes."""
        log_odds = self.prior_log_odds + sum(
            (votes == vote) @ self.evidence(vote) for vote in (KEEP, REJECT)
        )
        return 1 / (1 + np.exp(-log_odds))


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior_rate: float
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior_rate) / (trials + _PRIOR_WEIGHT)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to ``votes`` (one column per rule), weighting each row by its document count in ``counts``."""
    is_keep = votes == KEEP
    is_reject = votes == REJECT
    has_vote = votes != ABSTAIN

    def m_step(good_weights: np.ndarray, bad_weights: np.ndarray) -> LabelModel:
        accuracy_on_good = np.minimum(
            _smoothed_rate(
                good_weights @ is_keep, good_weights @ has_vote, _PRIOR_ACCURACY_ON_GOOD
            ),
            _MAX_ACCURACY,
        )
        accuracy_on_bad = np.minimum(
            _smoothed_rate(
                bad_weights @ is_reject, bad_weights @ has_vote, _PRIOR_ACCURACY_ON_BAD
            ),
            _MAX_ACCURACY,
        )
        # Clamp so that a rule is at worst uninformative: its votes never support the opposite label.
        accuracy_on_bad = np.maximum(accuracy_on_bad, 1 - accuracy_on_good)
        return LabelModel(
            float(
                _smoothed_rate(
                    good_weights.sum(),
                    (good_weights + bad_weights).sum(),
                    _PRIOR_GOOD_RATE,
                )
            ),
            accuracy_on_good,
            accuracy_on_bad,
        )

    # With a more lenient initialisation, EM misclassifies low-quality text that only two rules detect as good.
    likely_bad = is_reject.sum(axis=1) >= 2
    model = m_step(counts * ~likely_bad, counts * likely_bad)
    for _ in range(_MAX_ITERATIONS):
        posterior = model.posterior(votes)
        model = m_step(counts * posterior, counts * (1 - posterior))
        if np.abs(model.posterior(votes) - posterior).max(initial=0) < _TOLERANCE:
            break
    return model
