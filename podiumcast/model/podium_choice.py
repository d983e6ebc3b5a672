"""Maximum-likelihood podium assignment for each race, based on its contenders' class probabilities."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.columns import (
    MAX_TOP_N,
    PODIUM_SIZE,
    PROBABILITY_COLUMNS,
    RACE_KEY,
    WINNER,
)
from podiumcast.functions.numbers import total

_PROBABILITY_FLOOR = 1e-15


def assign_podium(forecast: DataFrame) -> DataFrame:
    """Add ``predicted_class``, assigning each place to one contender to maximize the joint likelihood.

    A race with too few contenders fills the places from the top. A shortlist has at most ``MAX_TOP_N``
    rows, so each race is aggregated into one row and all permutations are evaluated.
    """

    def log_prob(mvp_class: int) -> Column:
        return F.log(
            F.greatest(PROBABILITY_COLUMNS[mvp_class], F.lit(_PROBABILITY_FLOOR))
        )

    indexed = forecast.withColumn(
        "seat",
        F.row_number().over(Window.partitionBy(*RACE_KEY).orderBy("player_id")) - 1,
    )
    gains = F.array(
        *[log_prob(WINNER - place) - log_prob(0) for place in range(PODIUM_SIZE)]
    )
    contender = F.struct(
        "seat", gains.alias("gains"), F.struct(*forecast.columns).alias("row")
    )
    races = indexed.groupBy(*RACE_KEY).agg(
        F.sort_array(F.collect_list(contender)).alias("contenders")
    )

    def score_assignment(assignment: Column) -> Column:
        # The penalty for an unfilled place outweighs any possible gain and is larger for higher places.
        gain = total(
            F.nvl(
                F.get("contenders", assignment[place])["gains"][place],
                F.lit(-1000.0 * (PODIUM_SIZE - place)),
            )
            for place in range(PODIUM_SIZE)
        )
        return F.struct((-gain).alias("loss"), assignment.alias("seats"))

    assignments = F.expr(
        f"array({', '.join(f'array{perm}' for perm in permutations(range(MAX_TOP_N), PODIUM_SIZE))})"
    )
    assigned = races.withColumn(
        "seats", F.array_min(F.transform(assignments, score_assignment))["seats"]
    )
    place = F.array_position("seats", F.col("seat"))
    predicted = F.when(place > 0, WINNER + 1 - place).otherwise(0).cast("int")
    return assigned.select("seats", F.inline("contenders")).select(
        "row.*", predicted.alias("predicted_class")
    )
