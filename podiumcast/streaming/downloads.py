"""Parse season files and awards pages as they arrive; a newer download replaces its race's rows.

Alongside its records, each download stores a version marker row numbered 0. This lets even an empty
download supersede older ones, including those that arrive late.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.columns import BOX_METRICS, RACE_KEY, VOTE_COUNTS, build_schema
from podiumcast.operators.joins import lookup_join
from podiumcast.operators.names import resolve_player_ids
from podiumcast.operators.selection import union_by_name
from podiumcast.operators.versions import keep_latest_per_key
from podiumcast.plans.ballots import unmatched_rows
from podiumcast.plans.inputs import read_name_lookup
from podiumcast.scratch import materialize, output_folder
from podiumcast.sources.ballot_pages import ballot_rows, ballot_tables, fetch_succeeded
from podiumcast.sources.season_files import (
    PLAYER_FILES,
    current_files,
    is_csv_of,
    parse_files,
    rejected_records,
)
from podiumcast.sources.sinks import write_parquet
from podiumcast.sources.tables import Source
from podiumcast.streaming.feeds import DEFAULT_BATCHES, apply_batches, read_feed
from podiumcast.streaming.live_table import LiveTable


def _keep_latest_downloads(
    rows: DataFrame, download_id: str, position: str
) -> DataFrame:
    """Return the deduplicated rows of each race's latest download."""
    version_columns = ["fetched_at", download_id, "batch_id"]
    latest_versions = keep_latest_per_key(
        rows.filter(F.col(position) == 0).select(*RACE_KEY, *version_columns),
        RACE_KEY,
        *version_columns,
    )
    return lookup_join(
        rows, latest_versions, [*RACE_KEY, *version_columns], "left_semi"
    ).distinct()


def stream_season_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update a typed player table as season files arrive, quarantining invalid records."""
    output = output_folder(spark, output)
    schema = build_schema(
        *RACE_KEY, "record_no", "file_id", "fetched_at", *PLAYER_FILES.headers.values()
    )
    keep_latest = partial(
        _keep_latest_downloads, download_id="file_id", position="record_no"
    )
    table = LiveTable(spark, f"{output}/live_player_records", schema, keep_latest)

    def process_batch(downloads: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_files(current_files(downloads), PLAYER_FILES))
        write_parquet(
            rejected_records(parsed),
            f"{output}/live_rejected_players/batch_id={batch_id}",
        )
        table.append(
            parsed.filter(F.col("reject_reason").isNull()), batch_id, reduced=True
        )

    feed = read_feed(spark, source, "season_files", output, batches).filter(
        is_csv_of(PLAYER_FILES)
    )
    apply_batches(feed, f"{output}/checkpoints/season_files", process_batch)
    records = table.read().filter(F.col("record_no") > 0)
    return records.select(
        *RACE_KEY, "record_no", "file_id", *PLAYER_FILES.required.values(), *BOX_METRICS
    )


def stream_extract_ballots(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Extract votes from awards pages as they are fetched; a recount replaces its race's votes."""
    output, columns = output_folder(spark, output), [
        *RACE_KEY,
        "row_no",
        "page_id",
        "player_id",
        *VOTE_COUNTS,
    ]
    schema = build_schema(*columns, "fetched_at")
    keep_latest = partial(
        _keep_latest_downloads, download_id="page_id", position="row_no"
    )
    table = LiveTable(spark, f"{output}/live_ballot_votes", schema, keep_latest)
    name_lookup = materialize(
        read_name_lookup(spark, source).select("league_id", "full_name", "player_id")
    )

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        html_tables = materialize(ballot_tables(pages))
        resolved = materialize(
            resolve_player_ids(ballot_rows(html_tables), name_lookup)
        )
        write_parquet(
            unmatched_rows(resolved),
            f"{output}/live_unmatched_ballots/batch_id={batch_id}",
        )
        version_markers = html_tables.select(
            *RACE_KEY, F.lit(0).alias("row_no"), "page_id", "fetched_at"
        )
        votes = resolved.filter(F.col("player_id").isNotNull())
        table.append(union_by_name([version_markers, votes]), batch_id, reduced=True)

    feed = read_feed(spark, source, "ballot_pages", output, batches).filter(
        fetch_succeeded()
    )
    apply_batches(feed, f"{output}/checkpoints/ballots", process_batch)
    return table.read().filter(F.col("row_no") > 0).select(*columns)
