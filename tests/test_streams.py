"""Streaming jobs must produce the same final tables regardless of batching, arrival order or restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from podiumcast.columns import PLAYER_KEY
from podiumcast.model.probabilities import rank_by_probability
from podiumcast.model.settings import BoostingSettings
from podiumcast.plans import forecasts
from podiumcast.plans.inputs import read_podium
from podiumcast.sources.season_files import PLAYER_FILES
from podiumcast.streaming import (
    downloads,
    feeds,
    live_table,
    standings,
    standings_sql,
    statistics,
    statistics_sql,
)
from podiumcast.streaming.feeds import apply_batches, read_feed
from podiumcast.streaming.live_table import LiveTable
from tests import brute_force
from tests.brute_force import to_tuples
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    data_files,
    day,
    append_input_files,
    input_rows,
    sorted_rows,
    write_tables,
)
from tests.odd_rows import PLAYER_HEADER, ballot, download, entry, page, player, vote


def test_streamed_files_match_batch_scan(spark, dirty):
    result = downloads.stream_season_files(spark, dirty)
    assert_rows(
        result, to_tuples(brute_force.records(dirty, PLAYER_FILES), result.columns)
    )


def test_streamed_pages_match_batch_extraction(spark, dirty):
    result = downloads.stream_extract_ballots(spark, dirty)
    assert_rows(result, to_tuples(brute_force.votes(dirty), result.columns))


@pytest.fixture
def merge_every_batch(monkeypatch):
    monkeypatch.setattr(live_table, "BATCHES_PER_MERGE", 1)


def test_empty_file_clears_season_and_supersedes_older_files(
    spark, tmp_path, merge_every_batch
):
    for file_id, text in [
        (2, PLAYER_HEADER + "1,A\nTOTAL"),
        (3, ""),
        (1, PLAYER_HEADER + "2,B"),
    ]:
        source = append_input_files(
            tmp_path / "in",
            season_files=[download(file_id, text, fetched_at=day(file_id))],
        )
        stored = downloads.stream_season_files(spark, source, tmp_path)
        assert sorted_rows(stored, "file_id", "player_id") == (
            [(2, 1)] if file_id == 2 else []
        )
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/live_rejected_players"), "record_text"
    ) == [("TOTAL",)]


def test_page_without_ballot_clears_race(spark, tmp_path):
    initial_pages = [
        page(1, ballot(("Ann Lee", 1, 10), ("Nobody", 0, 1))),
        page(2, "", 500, fetched_at=day(9)),
    ]
    source = append_input_files(
        tmp_path / "in",
        player_directory=[entry(1, 7, "Ann Lee")],
        ballot_pages=initial_pages,
    )
    assert sorted_rows(
        downloads.stream_extract_ballots(spark, source, tmp_path), "player_id"
    ) == [(7,)]
    append_input_files(
        tmp_path / "in",
        ballot_pages=[page(3, "<p>Recount under way", fetched_at=day(2))],
    )
    assert downloads.stream_extract_ballots(spark, source, tmp_path).isEmpty()
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/live_unmatched_ballots"), "printed_name"
    ) == [("Nobody",)]


FIRST_BATCH = {
    "player_seasons": [
        player(player_id, player_id * 10.0, 1.0, 2.0) for player_id in range(1, 8)
    ],
    "team_seasons": [{"team_id": 11, "w": 3.0}],
    "award_votes": [
        *[vote(player_id, player_id * 10) for player_id in range(3, 8)],
        vote(9, 1, season="2001-02"),
    ],
}
# Duplicates, years-old stale versions, a correction, a recount, and join matches for previously unmatched rows.
SECOND_BATCH = {
    "player_seasons": [
        player(1, 10.0, 1.0, 2.0),
        player(2, 999.0, fetched_at=day(1, 1995)),
        player(7, 0.0, fetched_at=day(2)),
        player(8, 5.0, team_id=11),
        player(9, 5.0, season="2001-02"),
    ],
    "team_seasons": [{"team_id": 10, "w": 5.0}, {"team_id": 11, "w": 3.0}],
    "award_votes": [
        vote(7, 1, fetched_at=day(2)),
        vote(3, 999, fetched_at=day(1, 1995)),
        vote(6, 60),
    ],
}
RESUMABLE_STREAM_STATEMENTS = {
    statistics.stream_current_players: statistics_sql.CURRENT_PLAYERS,
    statistics.stream_player_team_join: statistics_sql.PLAYER_TEAM_PAIRS,
    statistics.stream_download_health: statistics_sql.DOWNLOAD_HEALTH,
    standings.stream_podium_labels: standings_sql.LIVE_PODIUM,
    standings.stream_contender_board: standings_sql.LIVE_BOARD,
}


@pytest.mark.parametrize("job", RESUMABLE_STREAM_STATEMENTS)
def test_resumed_stream_handles_late_rows_and_recounts(
    spark, tmp_path, job, merge_every_batch
):
    original_conf = spark.conf.getAll
    job(spark, append_input_files(tmp_path / "in", **FIRST_BATCH), tmp_path)
    source = append_input_files(tmp_path / "in", **SECOND_BATCH)
    assert_matches_sql(
        job(spark, source, tmp_path), source, RESUMABLE_STREAM_STATEMENTS[job]
    )
    assert list(tmp_path.glob("*/merged")) and not list(
        tmp_path.glob("checkpoints/*/state")
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "job", [statistics.stream_download_health, statistics.stream_player_team_join]
)
def test_stream_finds_earlier_rows_across_multiple_merges(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(live_table, "BATCHES_PER_MERGE", 2)
    for i in range(5):
        players = [player(0, 1.0, team_id=4), player(i + 1, team_id=i // 2)]
        source = append_input_files(
            tmp_path / "in", player_seasons=players, team_seasons=[{"team_id": i}]
        )
    assert_matches_sql(
        job(spark, source, tmp_path, batches=5),
        source,
        RESUMABLE_STREAM_STATEMENTS[job],
    )
    assert list(tmp_path.glob("*/merged/_replaced"))


@pytest.mark.parametrize(
    "job, appends_before_the_stop",
    [
        (statistics.stream_download_health, 2),
        (statistics.stream_player_team_join, 1),
        (standings.stream_podium_labels, 1),
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, tmp_path, monkeypatch, merge_every_batch, job, appends_before_the_stop
):
    job(spark, append_input_files(tmp_path / "in", **FIRST_BATCH), tmp_path)
    source = append_input_files(tmp_path / "in", **SECOND_BATCH)
    original_append = LiveTable.append
    append_results = []

    def append_then_fail(*args, **kwargs):
        append_results.append(original_append(*args, **kwargs))
        if len(append_results) == appends_before_the_stop:
            raise RuntimeError("stopped before the batch was recorded")
        return append_results[-1]

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(LiveTable, "append", append_then_fail)
        job(spark, source, tmp_path)
    assert_matches_sql(
        job(spark, source, tmp_path), source, RESUMABLE_STREAM_STATEMENTS[job]
    )


def test_batch_writes_only_its_own_rows(spark, tmp_path):
    statistics.stream_current_players(
        spark, append_input_files(tmp_path / "in", **FIRST_BATCH), tmp_path
    )
    files_before = data_files(tmp_path / "live_players")
    statistics.stream_current_players(
        spark,
        append_input_files(tmp_path / "in", player_seasons=[player(99)] * 3),
        tmp_path,
    )
    new_files = data_files(tmp_path / "live_players") - files_before
    assert (
        all(file.exists() for file in files_before)
        and sum(pq.read_metadata(file).num_rows for file in new_files) == 1
    )


def test_batch_size_respects_byte_limit(spark, tmp_path, monkeypatch):
    for player_id in range(4):
        source = append_input_files(tmp_path / "in", award_votes=[vote(player_id, 1)])
    monkeypatch.setattr(
        feeds,
        "MAX_BATCH_BYTES",
        2 * max(file.stat().st_size for file in data_files(tmp_path)) + 1,
    )
    feed = read_feed(spark, source, "award_votes", str(tmp_path), batches=1)
    row_counts = []
    apply_batches(
        feed,
        f"{tmp_path}/checkpoint",
        lambda batch_df, _: row_counts.append(batch_df.count()),
    )
    assert row_counts == [2, 2]


def test_read_feed_rejects_snapshot_modified_after_read(spark, tmp_path):
    read_feed(
        spark,
        write_tables(tmp_path, award_votes=[vote(1, 1)]),
        "award_votes",
        str(tmp_path),
        1,
    )
    modified_source = write_tables(tmp_path, award_votes=[vote(1, 1), vote(2, 2)])
    with pytest.raises(ValueError, match="changed after the stream read it"):
        read_feed(spark, modified_source, "award_votes", str(tmp_path), 1)


def test_live_forecast_matches_batch_forecast_with_same_model(spark, small, tmp_path):
    tables = {
        name: input_rows(small, name)
        for name in ("player_seasons", "team_seasons", "award_votes")
    }
    source = append_input_files(tmp_path / "in", **tables)
    settings = BoostingSettings(rounds=2)
    initial_forecast = standings.stream_forecast(
        spark, source, tmp_path, settings=settings
    ).toPandas()
    model_dir = tmp_path / "live_forecast_inputs/model"
    model_files = data_files(model_dir)

    race = initial_forecast.iloc[0][["league_id", "season"]].to_dict()
    non_contender_id = next(
        row["player_id"]
        for row in tables["player_seasons"]
        if race.items() <= row.items()
        and row["player_id"] not in initial_forecast["player_id"].values
    )
    append_input_files(
        tmp_path / "in",
        award_votes=[
            vote(non_contender_id, 10**6, 10**5, **race, fetched_at=day(1, 2030))
        ],
    )
    live_forecast = standings.stream_forecast(spark, source, tmp_path)

    batch_forecast = forecasts.ranked_forecast(spark, source, model=str(model_dir))
    voting_leagues = {
        row["league_id"]
        for row in tables["award_votes"]
        if row["season"] == race["season"]
    }
    assert_rows(
        live_forecast,
        [
            row
            for row in sorted_rows(batch_forecast, *live_forecast.columns)
            if row[0] in voting_leagues
        ],
    )
    assert (non_contender_id,) in sorted_rows(
        live_forecast, "player_id"
    ) and data_files(model_dir) == model_files


def test_live_forecast_predicts_winners(spark, medium):
    forecast = standings.stream_forecast(
        spark, medium, settings=BoostingSettings(rounds=2), batches=1
    )
    winners = rank_by_probability(forecast).join(
        read_podium(spark, medium).where("mvp_class = 3"), PLAYER_KEY
    )
    assert winners.toPandas().eval("win_rank == 1").mean() >= 0.75
