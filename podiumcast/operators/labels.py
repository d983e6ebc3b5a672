"""Build podium labels from votes or manual entries, default the rest to 0, and encode them for a model."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.columns import PLAYER_KEY, PODIUM_SIZE, RACE_KEY, WINNER
from podiumcast.operators.ranking import top_per_group


def rank_podium(votes: DataFrame) -> DataFrame:
    """Assign classes 3, 2 and 1 to each race's top three by vote points; ties go to the lower id."""
    order_by = [F.desc_nulls_last("vote_points"), "player_id"]
    podium = top_per_group(votes, RACE_KEY, order_by, PODIUM_SIZE, "place")
    return podium.select(
        *PLAYER_KEY, (WINNER + 1 - F.col("place")).alias("mvp_class"), "vote_points"
    )


def deduplicate_manual_podium(manual_podium: DataFrame) -> DataFrame:
    """Return the highest manually entered class for each player key, ignoring rows that contain a null."""
    return (
        manual_podium.dropna()
        .groupBy(*PLAYER_KEY)
        .agg(F.max("mvp_class").alias("mvp_class"))
    )


def complete_labels(players: DataFrame, podium: DataFrame) -> DataFrame:
    """Add ``mvp_class``, defaulting to 0 for players not on the podium. Unmatched podium rows are dropped."""
    labelled_df = players.join(
        podium.select(*PLAYER_KEY, "mvp_class"), PLAYER_KEY, "left"
    )
    return labelled_df.fillna(0, ["mvp_class"])


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``mvp_class`` from a complete label table, dropping unmatched rows."""
    return features.join(labels.select(*PLAYER_KEY, "mvp_class"), PLAYER_KEY)


def encode_class(class_map: Mapping[int, int]) -> Column:
    """Encode ``mvp_class`` using ``class_map``. An unmapped class fails the job instead of producing null."""
    code_map = F.create_map(
        *[F.lit(value) for entry in class_map.items() for value in entry]
    )
    error_message = F.format_string(
        "The class map has no code for class %s.", "mvp_class"
    )
    return F.coalesce(
        F.try_element_at(code_map, F.col("mvp_class")), F.raise_error(error_message)
    )
