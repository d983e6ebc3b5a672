"""Quality filtering by weak supervision.

Rules vote to keep or reject a document, or abstain. Their accuracies are estimated from the votes on
the whole corpus, without labels, and each document is classified by its posterior probability of being good.
A single anomalous signal therefore does not reject an otherwise good document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.llm.label_model import (
    ABSTAIN,
    KEEP,
    REJECT,
    LabelModel,
    fit_label_model,
)
from podiumcast.llm.quality_signals import compute_quality_signals
from podiumcast.scratch import materialize

# Fitting collects one row per distinct vote combination, so at most 3 ** MAX_RULES rows.
MAX_RULES = 13


@dataclass(frozen=True)
class QualityRule:
    """Reject and keep SQL predicates over the quality signals. If neither matches, the rule abstains."""

    name: str
    rejects: str
    keeps: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.rejects), REJECT)
            .when(F.expr(self.keeps), KEEP)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("too_short", "n_words < 20", "n_words >= 50"),
    QualityRule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    QualityRule(
        "few_letters", "n_letters < 0.85 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    QualityRule("digits", "n_digits > 0.3 * word_chars", "n_digits < 0.1 * word_chars"),
    QualityRule(
        "capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.15 * n_letters"
    ),
    QualityRule(
        "exclamations",
        "n_exclamations > 0.3 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    QualityRule(
        "bare_marks", "n_bare_marks > 0.2 * n_words", "n_bare_marks < 0.05 * n_words"
    ),
    QualityRule(
        "doubled_marks",
        "n_doubled_marks > 0.2 * n_words",
        "n_doubled_marks < 0.03 * n_words",
    ),
    QualityRule(
        "repeated_passages",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines > 0.4 * n_lines",
        "n_lines > 2 AND n_dup_lines < 0.1 * n_lines",
    ),
    QualityRule("stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.05 * n_words"),
    QualityRule(
        "no_function_words",
        "n_words >= 20 AND n_function_words < 0.05 * n_words",
        "n_function_words > 0.15 * n_words",
    ),
    QualityRule(
        "abuse",
        "n_insults > 1 AND n_insults > 0.005 * n_words",
        "n_words >= 20 AND n_insults = 0",
    ),
)


def fit_rules(
    signals_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows of ``signals_df``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules, not {len(rules)}.")
    vote_cols = [f"vote_{i}" for i in range(len(rules))]
    votes = [
        rule.vote().cast("tinyint").alias(name) for rule, name in zip(rules, vote_cols)
    ]
    vote_counts = (
        signals_df.groupBy(*votes)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in vote_cols])
    )
    return fit_label_model(
        np.column_stack([vote_counts[name].to_numpy() for name in vote_cols]),
        vote_counts["count"].to_numpy(),
    )


def assess_quality(
    docs_df: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each document's quality signals, posterior probability ``p_good`` and ``accepted`` flag.

    ``objections`` lists the rules that voted to reject the document, even if it was accepted.
    ``threshold`` is inclusive. Null texts and texts with no words are always rejected.
    Long texts are never truncated. Rows are deduplicated by ``doc_id``, and null ids are
    dropped. Empty input returns no rows. Other columns are ignored.
    """
    signals_df = materialize(compute_quality_signals(docs_df))
    model = fit_rules(signals_df, rules)
    log_odds = F.lit(model.prior_log_odds)
    for rule, reject_weight, keep_weight in zip(
        rules, model.evidence(REJECT).tolist(), model.evidence(KEEP).tolist()
    ):
        log_odds += (
            F.when(rule.vote() == REJECT, reject_weight)
            .when(rule.vote() == KEEP, keep_weight)
            .otherwise(0.0)
        )
    failed_rules = F.array_compact(
        F.array(*[F.when(F.expr(rule.rejects), rule.name) for rule in rules])
    )
    scored_df = signals_df.withColumns(
        {"objections": failed_rules, "p_good": 1 / (1 + F.exp(-log_odds))}
    )
    return scored_df.withColumn(
        "accepted", (F.col("p_good") >= threshold) & (F.col("n_words") > 0)
    )
