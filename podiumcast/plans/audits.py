"""Data quality reports on the typed input tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcast.columns import (
    PLAYER_KEY,
    PLAYER_METRICS,
    RACE_KEY,
    TEAM_KEY,
    VOTE_COUNTS,
)
from podiumcast.functions.numbers import finite
from podiumcast.functions.seasons import is_season_label
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.medians import exact_medians, value_counts
from podiumcast.operators.selection import union_by_name
from podiumcast.plans.inputs import (
    read_player_metrics,
    read_players,
    read_podium,
    read_votes,
)
from podiumcast.scratch import materialize, output_folder
from podiumcast.sources.tables import Source, read_table

_KEYED_TABLES = {
    "player_seasons": "player_id",
    "team_seasons": "team_id",
    "award_votes": "player_id",
    "manual_podium": "player_id",
}


def _violated_rules() -> Column:
    """Return the comma-separated names of the validation rules that a player row violates."""
    pct_metrics = [metric for metric in PLAYER_METRICS if metric.endswith("_pct")]
    rules = {
        "bad_season": ~is_season_label("season"),
        "no_name": F.coalesce(F.trim("player_name"), F.lit("")) == "",
        "no_team": F.col("team_id").isNull(),
        "unknown_team": F.col("team_id").isNotNull() & F.col("team_known").isNull(),
        "no_metrics": F.coalesce(*PLAYER_METRICS).isNull(),
        # Spark orders NaN above infinity, so a single comparison detects both.
        "not_finite": F.greatest(*map(F.abs, PLAYER_METRICS)) >= float("inf"),
        "negative": F.least(*map(finite, PLAYER_METRICS)) < 0,
        "share_above_one": F.greatest(*map(finite, pct_metrics)) > 1,
    }
    return F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )


def validate_player_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split raw player rows into valid and quarantined rows, and return all rule violations.

    Both are written in one pass, to the ``verdict=sound`` and ``verdict=quarantined`` partitions.
    """
    players = read_table(spark, source, "player_seasons").distinct()
    join_keys = ["league_id", "team_id"]
    teams = read_table(spark, source, "team_seasons").select(
        *join_keys, F.lit(True).alias("team_known")
    )
    validated = (
        lookup_join(players, teams.distinct(), join_keys)
        .select(*players.columns, _violated_rules().alias("broken_rules"))
        .withColumn(
            "verdict",
            F.when(F.col("broken_rules") == "", "sound").otherwise("quarantined"),
        )
    )
    path = f"{output_folder(spark, output)}/validated_players"
    validated.write.partitionBy("verdict").option(
        "partitionOverwriteMode", "static"
    ).parquet(path, "overwrite")

    written = spark.read.schema(validated.schema).parquet(path)
    if (n_written := written.count()) != (n_read := players.count()):
        raise RuntimeError(
            f"{n_read} distinct player rows were read but {n_written} were written."
        )
    rule_name = F.explode(F.split("broken_rules", ",")).alias("rule_name")
    return written.filter(F.col("verdict") == "quarantined").select(
        *PLAYER_KEY, "fetched_at", rule_name
    )


def _find_duplicate_keys(df: DataFrame, table_name: str, id_col: str) -> DataFrame:
    versions = df.dropna(subset=[*RACE_KEY, id_col]).groupBy(*df.columns).count()
    return (
        versions.groupBy(
            F.lit(table_name).alias("source_table"),
            *RACE_KEY,
            F.col(id_col).alias("entity_id"),
        )
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("n_rows") > 1)
    )


def key_repeat_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate keys that would cause join fan-out; ``n_versions`` of 1 means exact duplicates."""
    return union_by_name(
        _find_duplicate_keys(read_table(spark, source, table_name), table_name, id_col)
        for table_name, id_col in _KEYED_TABLES.items()
    )


def _count_rows_per_key(keys: list[str], **tables: DataFrame) -> DataFrame:
    """Count each table's rows per key. Unlike a join, a union allows partial aggregation before the shuffle."""
    tagged = [
        df.select(*keys, F.lit(name).alias("side")) for name, df in tables.items()
    ]
    count_exprs = [F.count_if(F.col("side") == name).alias(name) for name in tables]
    return union_by_name(tagged).groupBy(*keys).agg(*count_exprs)


def join_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows per race that the feature and label joins leave unmatched or silently drop."""
    team_counts = _count_rows_per_key(
        TEAM_KEY,
        members=read_players(spark, source),
        teams=read_table(spark, source, "team_seasons"),
    )
    player_counts = _count_rows_per_key(
        PLAYER_KEY,
        players=read_table(spark, source, "player_seasons"),
        votes=read_table(spark, source, "award_votes"),
        podium=read_podium(spark, source),
    )
    n_members = F.col("members")
    has_team = F.col("teams") > 0
    has_votes = F.col("votes") > 0
    missing_player = F.col("players") == 0
    return (
        union_by_name([team_counts, player_counts])
        .groupBy(*RACE_KEY)
        .agg(
            F.count_if(~missing_player).alias("n_players"),
            F.sum(F.when(~has_team, n_members).otherwise(0)).alias(
                "players_without_team"
            ),
            F.count_if(has_team & (n_members == 0)).alias("teams_without_players"),
            F.count_if(has_votes).alias("n_votes"),
            F.count_if(has_votes & missing_player).alias("votes_without_player"),
            F.count_if((F.col("podium") > 0) & missing_player).alias(
                "podium_without_player"
            ),
        )
    )


def ballot_completeness_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Flag ballots likely missing their top players: first-place votes total under half the league median."""
    ballots = (
        read_votes(spark, source)
        .fillna(0, VOTE_COUNTS)
        .groupBy(*RACE_KEY)
        .agg(
            F.count("*").alias("n_players"),
            F.sum("vote_points").alias("total_points"),
            F.sum("vote_first").alias("total_first"),
        )
    )
    # Each window partition has only one row per season.
    league_median = F.median("total_first").over(Window.partitionBy("league_id"))
    is_suspect = F.col("total_first") < F.col("usual_first") / 2
    return ballots.withColumn("usual_first", league_median).withColumn(
        "suspect", is_suspect
    )


def season_metric_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each metric by season to expose missing values and drift that pooled scaling hides."""
    players = read_player_metrics(spark, source)
    keys = ["season", "metric"]
    coverage = (
        players.groupBy(*RACE_KEY)
        .agg(
            F.count("*").alias("n"),
            *[F.count(metric).alias(metric) for metric in PLAYER_METRICS],
        )
        .unpivot(["season", "n"], PLAYER_METRICS, "metric", "n_values")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.col("n") - F.col("n_values")).alias("n_missing"),
            F.count_if(F.col("n_values") == 0).alias("n_leagues_without"),
        )
    )
    counts = materialize(value_counts(players, PLAYER_METRICS, ["season"]).dropna())
    summary_stats = counts.groupBy(*keys).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_value"),
    )
    return coverage.join(summary_stats, keys, "left").join(
        exact_medians(counts, keys), keys, "left"
    )
