"""Build the label tables and encode them with class maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.columns import PLAYER_KEY, build_schema
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.labels import complete_labels, deduplicate_manual_podium
from podiumcast.plans.inputs import read_player_keys, read_podium
from podiumcast.scratch import materialize, output_folder
from podiumcast.sources.class_maps import class_map_entries, invalid_class_maps
from podiumcast.sources.sinks import read_stored, quarantine_rows, write_csv
from podiumcast.sources.tables import Source, read_table

LABEL_SCHEMA = build_schema(*PLAYER_KEY, "mvp_class")


def podium_labels(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Label each race's winner (3), runner-up (2) and third place (1) by vote points, and write to CSV."""
    return write_csv(
        read_podium(spark, source), f"{output_folder(spark, output)}/podium"
    )


def full_labels(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    podium: str | None = None,
) -> DataFrame:
    """Label every player-season, using class 0 for non-podium players, and write to CSV.

    ``podium`` is the path of a stored podium table; by default one is derived from the votes. Ranking
    happens before the join, so no player is promoted when a podium player has no statistics.
    """
    output = output_folder(spark, output)
    if podium is None:
        podium_df = podium_labels(spark, source, output)
    else:
        podium_df = deduplicate_manual_podium(read_stored(spark, podium, LABEL_SCHEMA))
    return write_csv(
        complete_labels(read_player_keys(spark, source), podium_df), f"{output}/labels"
    )


def full_labels_manual(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Label every player-season from the manual podium, and report unmatched and conflicting rows."""
    output = output_folder(spark, output)
    players = materialize(read_player_keys(spark, source))
    manual_podium = read_table(spark, source, "manual_podium")

    unmatched = manual_podium.distinct().join(players, PLAYER_KEY, "left_anti")
    quarantine_rows(
        unmatched,
        f"{output}/unmatched_podium",
        "hand-typed podium rows match no player",
    )
    conflicts = (
        manual_podium.dropna()
        .groupBy(*PLAYER_KEY)
        .agg(
            F.min("mvp_class").alias("lowest_class"),
            F.max("mvp_class").alias("chosen_class"),
        )
        .filter(F.col("lowest_class") < F.col("chosen_class"))
    )
    quarantine_rows(
        conflicts,
        f"{output}/clashing_podium",
        "players were typed with several classes",
    )
    return write_csv(
        complete_labels(players, deduplicate_manual_podium(manual_podium)),
        f"{output}/labels",
    )


def label_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the manual and vote-derived podium labels for each player."""
    auto_podium = read_podium(spark, source).withColumnRenamed(
        "mvp_class", "auto_class"
    )
    manual_podium = deduplicate_manual_podium(
        read_table(spark, source, "manual_podium")
    )
    verdict = (
        F.when(F.col("manual_class").isNull(), "auto_only")
        .when(F.col("auto_class").isNull(), "manual_only")
        .when(F.col("auto_class") == F.col("manual_class"), "agree")
        .otherwise("differ")
    )
    joined = auto_podium.join(
        manual_podium.withColumnRenamed("mvp_class", "manual_class"), PLAYER_KEY, "full"
    )
    return joined.withColumn("verdict", verdict)


def read_class_maps(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the stored JSON class maps, and return their entries with the inverse mapping."""
    class_maps = read_table(spark, source, "class_maps")
    report_path = f"{output_folder(spark, output)}/invalid_class_maps"
    quarantine_rows(
        invalid_class_maps(class_maps), report_path, "class maps are invalid"
    )
    return class_map_entries(class_maps)


def encode_labels(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    map_name: str = "winner_first",
    strict: bool = False,
) -> DataFrame:
    """Encode the manual labels with a stored class map, and report unmapped classes.

    An unmapped class gets a null code. With ``strict``, which training requires, it fails the job.
    """
    podium = deduplicate_manual_podium(read_table(spark, source, "manual_podium"))
    labels = materialize(complete_labels(read_player_keys(spark, source), podium))
    class_map = read_table(spark, source, "class_maps").filter(
        F.col("map_name") == map_name
    )
    codes = class_map_entries(class_map).select("mvp_class", "mvp_enc")
    encoded = lookup_join(labels, codes, ["mvp_class"]).select(
        *labels.columns, "mvp_enc"
    )

    unmapped = encoded.filter(F.col("mvp_enc").isNull()).groupBy("mvp_class")
    report_path = f"{output_folder(spark, output)}/unmapped_classes"
    message = f"classes have no code in the map {map_name}"
    n_unmapped = quarantine_rows(
        unmapped.agg(F.count("*").alias("n_rows")), report_path, message
    )
    if strict and n_unmapped:
        raise ValueError(f"{n_unmapped} {message}; see {report_path}")
    return encoded
