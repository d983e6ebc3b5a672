"""Tests for batch job validation, options, persisted tables and side outputs."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from podiumcast.plans import audits, boards, cleaning, features, ingest, labels
from podiumcast.plans.inputs_sql import RANKED_PLAYERS
from podiumcast.sources.sinks import read_stored
from tests.helpers import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    sorted_rows,
    run_sql,
    write_tables,
)
from tests.odd_rows import player


def _write_players_with_columns(columns: list[str], directory) -> str:
    table = arrow_table("player_seasons", [player(1, 1.0), player(2, 3.0)])
    pq.write_table(table.select(columns), directory / "player_seasons.parquet")
    return str(directory)


def test_cleaning_keeps_available_metrics_and_warns_on_missing(spark, tmp_path, caplog):
    id_columns = ["league_id", "season", "player_id", "player_name", "team_id"]
    cleaned_df = cleaning.clean_players(
        spark, _write_players_with_columns([*id_columns, "fetched_at", "pts"], tmp_path)
    )
    assert cleaned_df.columns == [*id_columns, "pts"] and sorted_rows(
        cleaned_df, "pts"
    ) == [(-1.0,), (1.0,)]
    assert "wanted columns: reb, ast" in caplog.text


def test_cleaning_raises_on_missing_key_columns_or_empty_input(spark, tmp_path):
    with pytest.raises(ValueError, match="required columns: player_name, team_id"):
        cleaning.clean_players(
            spark,
            _write_players_with_columns(
                ["league_id", "season", "player_id", "fetched_at"], tmp_path
            ),
        )
    with pytest.raises(ValueError, match="no player rows"):
        cleaning.clean_players(
            spark, write_tables(tmp_path / "empty", player_seasons=[])
        )


def test_feature_build_writes_csv_and_warns_on_missing_votes(
    spark, small, tmp_path, caplog
):
    result_df = features.build_features_without_votes(spark, small, tmp_path)
    assert (
        list((tmp_path / "features").glob("*.csv")) and "no votes table" in caplog.text
    )
    assert_rows(
        read_stored(spark, tmp_path / "features", features.FEATURE_SCHEMA),
        sorted_rows(result_df),
    )


def test_labelling_raises_on_missing_votes_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="award_votes is missing"):
        labels.podium_labels(spark, str(tmp_path))


@pytest.mark.parametrize("top_n", [2, 11])
def test_rejects_out_of_range_top_n(spark, small, top_n):
    with pytest.raises(ValueError, match="3 to 10"):
        boards.contender_board(spark, small, top_n=top_n)


def test_season_filter_does_not_change_ranks(spark, small):
    board_df = boards.contender_board(spark, small, season="2022-23", top_n=3)
    predicate = "season = '2022-23' AND score_rank <= 3"
    assert_matches_sql(
        board_df,
        small,
        f"SELECT {', '.join(board_df.columns)} FROM ({RANKED_PLAYERS}) WHERE {predicate}",
    )


def test_training_matrix_respects_season_top_n_and_exclude(spark, small, tmp_path):
    training_df = features.training_matrix(
        spark, small, tmp_path, season="2020-21", top_n=4, exclude=["pts"]
    )
    predicate = "season < '2020-21' AND score_rank <= 4"
    assert_matches_sql(
        training_df,
        small,
        f"SELECT {', '.join(training_df.columns)} FROM ({RANKED_PLAYERS}) WHERE {predicate}",
    )
    assert (
        json.loads((tmp_path / "training_features.json").read_text())
        == training_df.columns[4:]
    )
    assert "pts" not in training_df.columns
    with pytest.raises(ValueError, match="not features: team_id"):
        features.feature_list(["team_id"])


def test_season_calendar_respects_year_range(spark, small):
    calendar_df = ingest.season_calendar(
        spark, small, first_year=2000, last_year=2000, last_ballot_year=1999
    )
    assert set(sorted_rows(calendar_df, "feed", "season")) == {
        ("players", "1999-00"),
        ("teams", "1999-00"),
    }


def test_rejected_requests_include_reject_reason(spark, dirty, tmp_path):
    boards.answer_board_requests(spark, dirty, tmp_path)
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_requests").filter(
        "request_id < 0"
    )
    assert sorted_rows(rejected_df, "request_id", "reject_reason") == [
        (-7, "season_without_ballot"),
        (-6, "league_without_ballots"),
        (-5, "no_league"),
        (-4, "top_n_out_of_range"),
        (-3, "top_n_out_of_range"),
    ]


def test_reports_unmatched_and_conflicting_manual_labels(spark, dirty, tmp_path):
    labels.full_labels_manual(spark, dirty, tmp_path)
    unmatched_df = spark.read.parquet(f"{tmp_path}/unmatched_podium").filter(
        "league_id = 1"
    )
    assert sorted_rows(unmatched_df, "season", "player_id") == [
        (None, 1),
        ("2000-01", None),
        ("2000-01 ", 1),
    ]
    conflicts_df = spark.read.parquet(f"{tmp_path}/clashing_podium").filter(
        "league_id = 1"
    )
    assert sorted_rows(conflicts_df, "player_id", "lowest_class", "chosen_class") == [
        (1, 1, 3)
    ]


def test_strict_encoding_raises_and_reports_unmapped_classes(spark, dirty, tmp_path):
    with pytest.raises(ValueError, match="no code in the map winner_first"):
        labels.encode_labels(spark, dirty, tmp_path, strict=True)
    assert {-1, 4} <= dict(
        sorted_rows(spark.read.parquet(f"{tmp_path}/unmapped_classes"))
    ).keys()


def test_invalid_class_maps_are_reported_by_name(spark, small, tmp_path):
    labels.read_class_maps(spark, small, tmp_path)
    invalid_maps = sorted_rows(
        spark.read.parquet(f"{tmp_path}/invalid_class_maps"), "map_name"
    )
    assert invalid_maps == [("as_list",), ("blank",), ("cut_off",), ("named",)]


def test_validation_splits_input_into_valid_and_quarantined_rows(
    spark, dirty, tmp_path
):
    violations_df = audits.validate_player_rows(spark, dirty, tmp_path)
    key_columns = violations_df.columns[:-1]
    valid_keys, quarantined_keys = (
        sorted_rows(
            spark.read.parquet(f"{tmp_path}/validated_players/verdict={verdict}"),
            *key_columns,
        )
        for verdict in ("sound", "quarantined")
    )
    distinct_keys = sorted_rows(
        run_sql(dirty, f"SELECT DISTINCT {', '.join(key_columns)} FROM player_seasons")
    )
    assert Counter(valid_keys + quarantined_keys) == Counter(distinct_keys)
    assert set(quarantined_keys) == set(sorted_rows(violations_df, *key_columns))
