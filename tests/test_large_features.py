"""Tests for the large-input code paths that build the feature table."""

import re

from podiumcast import sizing
from podiumcast.operators import features as operators
from podiumcast.operators import joins
from podiumcast.plans import cleaning, features, features_sql
from podiumcast.scratch import materialize
from podiumcast.sources.sinks import read_stored
from tests.helpers import assert_matches_sql, assert_rows, sorted_rows, write_tables


def write_race_data(directory) -> str:
    """Write three small races and one 60-player race, with some unmatched teams and some votes."""
    keys = [
        {"league_id": min(player_id // 6, 3), "player_id": player_id}
        for player_id in range(78)
    ]
    return write_tables(
        directory,
        player_seasons=[
            {**key, "team_id": i % 4, "pts": i % 11, "reb": i % 5 or None}
            for i, key in enumerate(keys)
        ],
        team_seasons=[
            {"league_id": i // 3, "team_id": i % 3, "w": i} for i in range(12)
        ],
        award_votes=[{**key, "vote_points": key["player_id"]} for key in keys[::5]],
    )


def test_salted_and_unsalted_races_are_written_to_one_gzip_csv_table(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(features, "PLAIN_CSV_BYTES", 0)
    source = write_race_data(tmp_path / "in")
    result_df = features.build_features(spark, source, tmp_path)
    assert_matches_sql(result_df, source, features_sql.FEATURE_TABLE)
    assert list((tmp_path / "features").glob("*.csv.gz"))
    assert_rows(
        read_stored(spark, tmp_path / "features", features.FEATURE_SCHEMA),
        sorted_rows(result_df),
    )


def test_builds_large_feature_table_without_votes(spark, tmp_path, as_if_large):
    source = write_race_data(tmp_path / "in")
    result_df = features.build_features_without_votes(spark, source, tmp_path)
    assert "Join" not in result_df._jdf.queryExecution().simpleString()
    assert_matches_sql(result_df, source, features_sql.FEATURE_TABLE_WITHOUT_VOTES)


def test_players_are_shuffled_once_for_both_joins_and_normalization(
    spark, tmp_path, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().simpleString())
        return materialize(df)

    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    monkeypatch.setattr(operators, "materialize", materialize_spy)
    features.build_features(spark, write_race_data(tmp_path / "in"), tmp_path)
    plan_above_player_scan = plans[-1].partition("FileScan")[0]
    assert re.findall("Window|HashJoin|Exchange", plan_above_player_scan) == [
        "Window",
        "HashJoin",
        "HashJoin",
        "Exchange",
    ]


def test_only_skewed_races_are_sorted_before_shuffle(spark, tmp_path, as_if_large):
    players_df = cleaning.delivered_players(spark, write_race_data(tmp_path))
    unskewed_plan, skewed_plan, _ = (
        players_df._jdf.queryExecution().simpleString().split("FileScan")
    )
    assert re.findall("Sort|Exchange", unskewed_plan) == ["Sort", "Exchange"]
    assert re.findall("Sort|Exchange", skewed_plan) == ["Sort", "Exchange", "Sort"]
    assert sorted_rows(players_df, "player_id") == [
        (player_id,) for player_id in range(78)
    ]
