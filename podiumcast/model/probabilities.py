"""Ranking and formatting of class probabilities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.columns import (
    CLASSES,
    PLAYER_KEY,
    PROBABILITY_COLUMNS,
    RACE_KEY,
    WINNER,
)
from podiumcast.functions.numbers import format_percent
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.ranking import quantize_score, number_rows

# Display headings for the class probability columns.
HEADINGS = {
    "p_winner": "P(MVP)",
    "p_runner_up": "P(Runner-up)",
    "p_third": "P(3rd)",
    "p_out": "P(Out)",
}


def rank_by_probability(forecast: DataFrame) -> DataFrame:
    """Add ``win_rank``, ranking each race's shortlisted contenders by descending win probability."""
    rank_window = Window.partitionBy(*RACE_KEY).orderBy(F.desc("p_winner"), "player_id")
    return forecast.withColumn("win_rank", F.row_number().over(rank_window))


def with_winner_text(forecast: DataFrame) -> DataFrame:
    return forecast.withColumn("p_winner_text", format_percent(F.col("p_winner")))


def pick_winners(ranked: DataFrame) -> DataFrame:
    """Return each race's top-ranked contender, even if winning is not that contender's most likely class."""
    n_contenders = F.count("*").over(Window.partitionBy(*RACE_KEY)).cast("int")
    chance_text = F.concat(format_percent(F.col("p_winner")), F.lit(" chance"))
    return (
        ranked.withColumns({"n_contenders": n_contenders, "chance_text": chance_text})
        .filter(F.col("win_rank") == 1)
        .select(
            *RACE_KEY,
            "n_contenders",
            "player_id",
            "player_name",
            "p_winner",
            "chance_text"
        )
    )


def probability_breakdown(ranked: DataFrame) -> DataFrame:
    """Format all four probabilities as percentages with display headings, ordered by race and ``win_rank``."""
    formatted = [
        format_percent(F.col(name)).alias(heading) for name, heading in HEADINGS.items()
    ]
    return ranked.select(
        *RACE_KEY, "win_rank", "player_id", "player_name", *formatted
    ).orderBy(*RACE_KEY, "win_rank")


def classes_by_likelihood() -> Column:
    """Return a row's (``probability``, ``predicted_class``) pairs, most likely first. Ties go to the higher class."""
    pairs = [
        F.struct(
            F.col(name).alias("probability"), F.lit(mvp_class).alias("predicted_class")
        )
        for mvp_class, name in enumerate(PROBABILITY_COLUMNS)
    ]
    return F.sort_array(F.array(*pairs), asc=False)


def decode_vectors(vectors: DataFrame, map_entries: DataFrame) -> DataFrame:
    """Decode stored model output with each class map that maps the four classes one-to-one to the four codes.

    ``vectors`` has a ``probabilities`` array indexed by code. The result has one row per map and
    vector, ranked within the race. The input need not be a shortlist, so races can be of any size.
    """
    sorted_entries = F.sort_array(F.collect_list(F.struct("mvp_class", "mvp_enc")))
    valid_maps = (
        map_entries.groupBy("map_name")
        .agg(
            sorted_entries["mvp_class"].alias("classes"),
            sorted_entries["mvp_enc"].alias("codes"),
        )
        .filter(
            (F.col("classes") == F.lit(CLASSES))
            & (F.sort_array("codes") == F.lit(CLASSES))
        )
        .select("map_name", "codes", F.get("codes", WINNER).alias("winner_code"))
    )
    exploded = vectors.select(
        "*", F.posexplode("probabilities").alias("winner_code", "p_winner")
    )
    non_winner_cols = [
        F.get("probabilities", F.get("codes", mvp_class)).alias(name)
        for mvp_class, name in enumerate(PROBABILITY_COLUMNS[:WINNER])
    ]
    decoded = lookup_join(exploded, valid_maps, ["winner_code"], "inner").select(
        "map_name", *PLAYER_KEY, *non_winner_cols, "p_winner"
    )
    order = [quantize_score("p_winner").desc(), "player_id"]
    return with_winner_text(
        number_rows(decoded, ["map_name", *RACE_KEY], order, "win_rank")
    )
