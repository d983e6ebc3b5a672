"""Intermediate steps of the main jobs, each exposed as its own DataFrame.

Use them to trace where a value came from without running or modifying the full jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.columns import (
    BOX_METRICS,
    BOX_NORMS,
    DEFAULT_TOP_N,
    FEATURES,
    MAX_TOP_N,
    PLAYER_IDENTITY,
    PLAYER_KEY,
    PLAYER_METRICS,
    PROBABILITY_COLUMNS,
    RACE_KEY,
    TEAM_KEY,
    VOTE_COUNTS,
    VOTE_NORMS,
)
from podiumcast.functions.numbers import format_percent
from podiumcast.model.classifier import PodiumModel
from podiumcast.model.metrics import accuracy, log_loss
from podiumcast.model.probabilities import probability_breakdown
from podiumcast.model.settings import FULL_SETTINGS, BoostingSettings
from podiumcast.operators.features import add_default_votes, join_team_stats, join_votes
from podiumcast.operators.labels import complete_labels, join_labels
from podiumcast.operators.ranking import top_n_per_season
from podiumcast.operators.scaling import Scaling
from podiumcast.operators.selection import (
    filter_season,
    filter_before_season,
    union_by_name,
)
from podiumcast.plans.ballots import ROW_KEY, read_ballot_tables
from podiumcast.plans.boards import BOARD_COLUMNS
from podiumcast.plans.forecasts import ranked_forecast
from podiumcast.plans.inputs import (
    read_contenders,
    read_player_keys,
    read_player_records,
    read_players,
    read_podium,
    read_scores,
    read_teams,
    read_votes,
    target_season,
)
from podiumcast.scratch import materialize
from podiumcast.sources.ballot_pages import (
    ballot_rows,
    cell_text,
    header_columns,
    raw_ballot_rows,
    table_rows,
)
from podiumcast.sources.class_maps import class_map_entries
from podiumcast.sources.tables import Source, read_table


def _ballot_table_rows(
    spark: SparkSession, source: Source, in_comment: bool
) -> DataFrame:
    tables = read_ballot_tables(spark, source).filter(F.col("in_comment") == in_comment)
    texts = F.transform(
        F.array_repeat(F.lit(0), F.array_max("cells.last_col")),
        lambda _, i: cell_text(i + 1),
    )
    return table_rows(tables, "page_id").select(
        *ROW_KEY, "page_id", F.to_json(texts).alias("cells_json")
    )


def visible_ballot_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows of ballot tables found in the visible HTML."""
    return _ballot_table_rows(spark, source, in_comment=False)


def commented_ballot_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows of ballot tables found only inside an HTML comment."""
    return _ballot_table_rows(spark, source, in_comment=True)


def ballot_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each ballot's two header rows into one header per column."""
    return header_columns(read_ballot_tables(spark, source), *RACE_KEY)


def ballot_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw text of each ballot row's name, points and first-place cells."""
    return raw_ballot_rows(read_ballot_tables(spark, source)).drop(
        "page_id", "fetched_at"
    )


def ballot_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each ballot row's vote counts as integers, defaulting to 0 for unparseable cells."""
    return ballot_rows(read_ballot_tables(spark, source)).select(*ROW_KEY, *VOTE_COUNTS)


def all_player_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Union the typed player rows with the player file records. Metrics missing from a source are null."""
    typed_players = read_players(spark, source).select(
        *PLAYER_IDENTITY, *PLAYER_METRICS
    )
    return union_by_name([typed_players, read_player_records(spark, source)])


def filled_player_records(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing metrics in the player file records with the median, without scaling."""
    records = materialize(read_player_records(spark, source))
    metrics = [name for name, dtype in records.dtypes if dtype == "double"]
    return Scaling.fit(records, metrics).impute_median(records)


def standardized_box_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Standardize points, rebounds and assists across all leagues and seasons."""
    players = materialize(read_players(spark, source).select(*PLAYER_KEY, *BOX_METRICS))
    return Scaling.fit(players, BOX_METRICS).clean(players)


def players_with_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Join the current player rows to their team stats, which are null for unmatched players."""
    return join_team_stats(
        read_players(spark, source).select(*PLAYER_IDENTITY), read_teams(spark, source)
    )


def players_with_votes(spark: SparkSession, source: Source) -> DataFrame:
    """Join each player-season to both vote counts, defaulting to 0 for players without votes."""
    return join_votes(read_player_keys(spark, source), read_votes(spark, source))


def players_before_the_vote(spark: SparkSession, source: Source) -> DataFrame:
    """Every current player's score metrics as they stand while there is no votes table."""
    return add_default_votes(
        read_players(spark, source).select(*PLAYER_KEY, *BOX_METRICS)
    )


def team_win_percentages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's win percentage, formatted as in the reports."""
    formatted_pct = format_percent(F.col("w_pct")).alias("w_pct_text")
    return read_teams(spark, source).select(*TEAM_KEY, "w_pct", formatted_pct)


def player_norms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five normalized metrics that make up each player's composite score."""
    return read_scores(spark, source).select(*PLAYER_KEY, *BOX_NORMS, *VOTE_NORMS)


def player_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's score with and without the vote metrics."""
    return read_scores(spark, source).select(
        *PLAYER_KEY, "composite_score", "box_score"
    )


def longest_shortlists(spark: SparkSession, source: Source) -> DataFrame:
    """Return each race's top ``MAX_TOP_N`` players. Any smaller shortlist is a prefix of this one."""
    return top_n_per_season(read_scores(spark, source), MAX_TOP_N).select(
        *BOARD_COLUMNS
    )


def player_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each player-season's class label from the votes, without writing the label tables."""
    return complete_labels(read_player_keys(spark, source), read_podium(spark, source))


def labelled_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Join each player's scores to their class label."""
    return join_labels(player_scores(spark, source), player_labels(spark, source))


def class_sizes_by_map(spark: SparkSession, source: Source) -> DataFrame:
    """Count the player-seasons that each entry of each valid class map would encode."""
    sizes = (
        player_labels(spark, source)
        .groupBy("mvp_class")
        .agg(F.count("*").alias("n_players"))
    )
    entries = class_map_entries(read_table(spark, source, "class_maps"))
    return entries.join(sizes, "mvp_class", "left").fillna({"n_players": 0})


def target_season_players(
    spark: SparkSession, source: Source, *, season: str | None = None
) -> DataFrame:
    """Return the current player rows for the target season."""
    players = read_players(spark, source).select(*PLAYER_IDENTITY, *PLAYER_METRICS)
    return filter_season(players, target_season(spark, source, season))


def earlier_labels(
    spark: SparkSession, source: Source, *, season: str | None = None
) -> DataFrame:
    """Return the labels available for training: those strictly before the target season."""
    return filter_before_season(
        player_labels(spark, source), target_season(spark, source, season)
    )


def scoring_matrix(
    spark: SparkSession, source: Source, *, season: str | None = None
) -> DataFrame:
    """Return the feature matrix for the target season's contenders, in the model's feature order."""
    contenders = read_contenders(spark, source, DEFAULT_TOP_N)
    return filter_season(contenders, target_season(spark, source, season)).select(
        *PLAYER_KEY, *FEATURES
    )


def contender_probabilities(
    spark: SparkSession, source: Source, *, settings: BoostingSettings = FULL_SETTINGS
) -> DataFrame:
    """Fit a model and predict class probabilities for all contenders. ``trained_on`` flags training rows."""
    contenders = read_contenders(spark, source, DEFAULT_TOP_N)
    target = target_season(spark, source)
    scored = PodiumModel.fit(
        filter_before_season(contenders, target), FEATURES, settings
    ).predict_proba(contenders)
    trained_on = (F.col("season") < target).alias("trained_on")
    return scored.select(*PLAYER_KEY, "mvp_class", trained_on, *PROBABILITY_COLUMNS)


def training_fit(
    spark: SparkSession, source: Source, *, settings: BoostingSettings = FULL_SETTINGS
) -> DataFrame:
    """Fit a model and compute its per-class log loss and accuracy on the training set."""
    by_class = (
        contender_probabilities(spark, source, settings=settings)
        .filter("trained_on")
        .groupBy("mvp_class")
    )
    return by_class.agg(F.count("*").alias("n_rows"), log_loss(), accuracy())


def forecast_breakdown(
    spark: SparkSession,
    source: Source,
    *,
    settings: BoostingSettings = FULL_SETTINGS,
    model: str | None = None
) -> DataFrame:
    """Rank the latest ballot season's contenders, most likely first, with all four probabilities as percentages."""
    return probability_breakdown(
        ranked_forecast(spark, source, settings=settings, model=model)
    )
