import random

import numpy as np
import pytest

from podiumcast.llm import reports
from podiumcast.llm.corpus import read_documents
from podiumcast.llm.label_model import ABSTAIN, KEEP, REJECT, fit_label_model
from podiumcast.llm.quality_rules import assess_quality


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.97, 0.6])
    accuracy_on_bad = np.array([0.8, 0.6, 0.9, 0.4, 0.4])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random((40_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, KEEP, REJECT),
    )

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    predicted_good = model.posterior(votes) >= 0.5
    passes_all_rules = (votes != REJECT).all(axis=1)
    assert (
        (predicted_good == is_good[:, 0]).mean()
        > 0.93
        > 0.75
        > (passes_all_rules == is_good[:, 0]).mean()
    )


def test_verdicts_match_held_out_labels(spark, medium):
    verdicts_df = reports.quality_verdicts(spark, medium).where("NOT base_failed")
    labelled = verdicts_df.join(
        spark.read.parquet(f"{medium}/labels.parquet"), "doc_id"
    ).toPandas()
    keep_rate = labelled.query("toxic == 0").groupby("quality")["kept"].mean()
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.1


def test_label_model_alone_rejects_each_low_quality_category(spark, large):
    verdicts_df = assess_quality(read_documents(spark, large)).where("n_words >= 50")
    violations = verdicts_df.selectExpr(
        "explode(objections) AS objection", "accepted"
    ).toPandas()
    acceptance_rate = violations.groupby("objection")["accepted"].mean()
    assert (
        acceptance_rate[["symbols", "capitals", "bare_marks", "stutter"]].max() < 0.15
    )
