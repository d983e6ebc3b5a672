"""Tests for the inputs the live forecast precomputes before streaming, using synthetic players."""

import pyarrow.parquet as pq

from podiumcast import scratch
from podiumcast.columns import SCORE_COLUMNS, VOTE_COUNTS
from podiumcast.model.settings import BoostingSettings
from podiumcast.plans.inputs import read_features
from podiumcast.streaming import standings
from tests.helpers import assert_rows, sorted_rows, write_tables


def test_prior_seasons_materialize_team_records_only_for_contenders(
    spark, tmp_path, monkeypatch
):
    seasons = ["2000-01", "2001-02"]
    keys = [
        {"season": season, "player_id": i, "team_id": i % 3}
        for season in seasons
        for i in range(12)
    ]
    source = write_tables(
        tmp_path / "in",
        player_seasons=[
            {**key, "pts": i, "reb": i % 4 or None} for i, key in enumerate(keys)
        ],
        team_seasons=[
            {"season": seasons[i // 2], "team_id": i % 2, "w": i} for i in range(4)
        ],
        award_votes=[{**key, "vote_points": key["player_id"]} for key in keys[1::2]],
    )
    scratch.shared_folder(spark)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    standings.stream_forecast(
        spark, source, tmp_path, settings=BoostingSettings(rounds=1), batches=1
    )

    tables = [
        pq.read_table(table_dir) for table_dir in (tmp_path / "scratch").iterdir()
    ]
    assert (
        max(
            table["season"].to_pylist().count(seasons[0])
            for table in tables
            if "w" in table.column_names
        )
        == 5
    )
    expected = (
        read_features(spark, source)
        .filter(f"season = '{seasons[1]}'")
        .drop(*VOTE_COUNTS, *SCORE_COLUMNS)
    )
    stored = pq.read_table(tmp_path / "live_forecast_inputs/players")
    assert stored.column_names == expected.columns
    assert_rows(stored, sorted_rows(expected))
