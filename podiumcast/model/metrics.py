"""Classification metrics for evaluating forecasts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.columns import PROBABILITY_COLUMNS
from podiumcast.model.classifier import PodiumModel, encode_rows, select_stage_rows
from podiumcast.model.probabilities import classes_by_likelihood
from podiumcast.session import run_concurrently

# Clip probabilities to this minimum so that one confident misprediction cannot make log loss infinite.
PROBABILITY_FLOOR = 1e-15


def most_likely_class() -> Column:
    return classes_by_likelihood()[0]["predicted_class"]


def log_loss() -> Column:
    """Return an aggregate expression for the mean of -ln(probability of the true class)."""
    true_class_prob = F.get(F.array(*PROBABILITY_COLUMNS), F.col("mvp_class"))
    return F.avg(-F.log(F.greatest(true_class_prob, F.lit(PROBABILITY_FLOOR)))).alias(
        "log_loss"
    )


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of rows whose most likely class is the true class."""
    return F.avg((most_likely_class() == F.col("mvp_class")).cast("double")).alias(
        "accuracy"
    )


def loss_by_tree_count(
    model: PodiumModel, df: DataFrame
) -> tuple[int, list[float | None]]:
    """Return the row count and the log loss after each boosting iteration.

    The model's loss is the sum of each stage's loss over that stage's rows. MLlib evaluates
    all iterations of a stage in one pass.
    """
    encoded = encode_rows(df, model.features, model.class_map)
    n_rows, *class_counts = encoded.agg(
        F.count("*"), *[F.count_if(F.col("code") == code) for code in model.codes]
    ).first()
    if not n_rows:
        return 0, [None] * model.settings.rounds

    def compute_stage_losses(stage_idx: int) -> list[float]:
        means = model.stages[stage_idx].evaluateEachIteration(
            select_stage_rows(encoded, model.codes, stage_idx)
        )
        # MLlib reports the deviance, which is twice the log loss.
        return [mean / 2 * sum(class_counts[stage_idx:]) for mean in means]

    nonempty_stages = [
        stage_idx
        for stage_idx in range(len(model.stages))
        if sum(class_counts[stage_idx:])
    ]
    unseen_class_losses = [
        (n_rows - sum(class_counts)) * -math.log(PROBABILITY_FLOOR)
    ] * model.settings.rounds
    loss_terms = [
        unseen_class_losses,
        *run_concurrently(df.sparkSession, compute_stage_losses, nonempty_stages),
    ]
    return n_rows, [sum(losses) / n_rows for losses in zip(*loss_terms)]
