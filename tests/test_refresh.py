import pytest

from podiumcast.columns import PLAYER_KEY
from podiumcast.plans import exports, refresh, refresh_sql
from podiumcast.plans.inputs_sql import VOTES
from tests import brute_force
from tests.brute_force import to_tuples
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    data_files,
    day,
    append_input_files,
    sorted_rows,
    run_sql,
    write_tables,
)
from tests.odd_rows import player, vote

HISTORICAL_SEASON = "1990-91"


def test_upsert_skips_seasons_without_new_rows(spark, tmp_path):
    rows = [
        player(1, 1.0, season=HISTORICAL_SEASON),
        player(1, 2.0),
        player(2, 3.0, fetched_at=day(9, 2024)),
    ]
    source = append_input_files(tmp_path / "in", player_seasons=rows)
    refresh.upsert_player_seasons(spark, source, tmp_path)
    files_before = data_files(
        tmp_path / f"current_players/season_folder={HISTORICAL_SEASON}"
    )

    updates = [
        player(1, None, fetched_at=day(1, 2024)),
        player(2, 9.0, fetched_at=day(1, 2024)),
    ]
    append_input_files(tmp_path / "in", player_seasons=updates)
    merged = refresh.upsert_player_seasons(spark, source, tmp_path)
    assert sorted_rows(merged, "season", "player_id", "pts", "merge_action") == [
        (HISTORICAL_SEASON, 1, 1.0, "kept"),
        ("2000-01", 1, None, "updated"),
        ("2000-01", 2, 3.0, "inserted"),
    ]
    assert files_before and files_before <= data_files(tmp_path / "current_players")


def test_team_refresh_rewrites_only_seasons_with_new_downloads(spark, tmp_path):
    teams = [
        {"team_id": 1, "season": HISTORICAL_SEASON},
        {"team_id": 1, "w": 1.0},
        {"team_id": 2, "league_id": 2},
    ]
    source = append_input_files(tmp_path / "in", team_seasons=teams)
    refresh.refresh_team_seasons(spark, source, tmp_path)
    files_before = data_files(
        tmp_path / f"current_teams/season_folder={HISTORICAL_SEASON}"
    )

    append_input_files(
        tmp_path / "in",
        team_seasons=[{"team_id": 1, "w": 2.0, "fetched_at": day(1, 2025)}],
    )
    for _ in range(2):
        stored = refresh.refresh_team_seasons(spark, source, tmp_path)
        assert_matches_sql(stored, source, refresh_sql.REFRESHED_TEAMS)
    assert files_before and files_before <= data_files(tmp_path / "current_teams")


def test_incremental_feature_refresh_resumes_from_last_run(spark, tmp_path):
    seasons = [HISTORICAL_SEASON, "2000-01", "2001-02"]
    players = [
        player(i, i * 2.0, 1.0, season=season) for i in (1, 2) for season in seasons
    ]
    source = append_input_files(
        tmp_path / "in",
        player_seasons=[
            *players,
            player(3, 9.0, season=HISTORICAL_SEASON, fetched_at=day(1, 2024)),
        ],
        team_seasons=[{"team_id": 10, "w_pct": 0.5}],
        award_votes=[vote(1, 10, fetched_at=day(2, 2024))],
    )
    refresh.refresh_features_incrementally(spark, source, tmp_path)
    files_before = data_files(
        tmp_path / f"current_features/season_folder={HISTORICAL_SEASON}"
    )

    append_input_files(
        tmp_path / "in",
        player_seasons=[
            player(1, 99.0, 7.0, 7.0, season="2001-02", fetched_at=day(3, 2024))
        ],
    )
    stored = refresh.refresh_features_incrementally(spark, source, tmp_path)
    assert_matches_sql(stored, source, refresh_sql.REFRESHED_FEATURES)
    assert files_before and files_before <= data_files(tmp_path / "current_features")
    progress = spark.read.parquet(f"{tmp_path}/feature_progress")
    assert sorted_rows(progress, "season", "n_rows") == [
        (HISTORICAL_SEASON, 3),
        ("2000-01", 4),
        ("2001-02", 3),
    ]


def test_incremental_feature_refresh_includes_late_arriving_rows(spark, tmp_path):
    seasons = [HISTORICAL_SEASON, "2000-01", "2001-02", "2002-03", "2003-04"]
    players = [
        player(i, i * 2.0, 1.0, season=season) for i in (1, 2) for season in seasons
    ]
    source = append_input_files(
        tmp_path / "in",
        player_seasons=[*players, player(3, 9.0, fetched_at=day(20, 2024))],
        team_seasons=[{"team_id": 10, "w_pct": 0.5}],
        award_votes=[vote(1, 10)],
    )
    refresh.refresh_features_incrementally(spark, source, tmp_path)
    partition_dirs = [
        tmp_path / f"current_features/season_folder={season}" for season in seasons[:2]
    ]
    files_before = list(map(data_files, partition_dirs))

    late_arrival = {"fetched_at": day(5, 2024)}
    append_input_files(
        tmp_path / "in",
        player_seasons=[player(4, 5.0, season="2001-02", **late_arrival)],
        team_seasons=[
            {"team_id": 10, "w_pct": 0.9, "season": "2002-03", **late_arrival}
        ],
        award_votes=[vote(2, 500, season="2003-04", **late_arrival)],
    )
    refreshed = refresh.refresh_features_incrementally(spark, source, tmp_path)
    assert_matches_sql(refreshed, source, refresh_sql.REFRESHED_FEATURES)
    assert {(4, None, 0), (1, 0.9, 0), (2, None, 500)} <= set(
        sorted_rows(refreshed, "player_id", "w_pct", "vote_points")
    )
    assert all(files_before) and list(map(data_files, partition_dirs)) == files_before

    files_before_rerun = data_files(tmp_path / "current_features")
    refresh.refresh_features_incrementally(spark, source, tmp_path)
    assert data_files(tmp_path / "current_features") == files_before_rerun


@pytest.mark.parametrize(
    "job", [refresh.refresh_team_seasons, refresh.refresh_features_incrementally]
)
def test_refresh_handles_high_season_cardinality(spark, tmp_path, job):
    # Simulate a corrupt feed with a different season value in every row.
    races = [{"season": f"s{i}", "fetched_at": day(1, 2025)} for i in range(10_001)]
    source = write_tables(
        tmp_path / "in",
        player_seasons=[player(1, 1.0, **race) for race in races],
        team_seasons=[{"team_id": 10, **race} for race in races],
        award_votes=[],
    )
    assert job(spark, source, tmp_path).select("season").distinct().count() == len(
        races
    )


def test_ballot_merge_replaces_all_votes_in_matching_races(spark, dirty, tmp_path):
    stored = brute_force.first_per_key(run_sql(dirty, VOTES).to_pylist())
    incoming = brute_force.first_per_key(brute_force.votes(dirty))
    races = {key[:2] for key in incoming}
    expected = [
        {**row, "merge_action": "kept"}
        for key, row in stored.items()
        if key[:2] not in races
    ]
    expected += [
        {**row, "merge_action": "updated" if key in stored else "inserted"}
        for key, row in incoming.items()
    ]

    merged = refresh.merge_ballots_into_votes(spark, dirty, tmp_path)
    assert_rows(merged, to_tuples(expected, merged.columns))
    rerun_result = refresh.merge_ballots_into_votes(spark, dirty, tmp_path).drop(
        "merge_action"
    )
    assert_rows(rerun_result, to_tuples(expected, rerun_result.columns))
    deleted = spark.read.parquet(f"{tmp_path}/deleted_votes").select(*PLAYER_KEY)
    assert_rows(
        deleted, [key for key in stored if key[:2] in races and key not in incoming]
    )


def test_export_overwrites_only_matching_races(spark, tmp_path):
    first = write_tables(
        tmp_path / "first",
        player_seasons=[player(1), player(2), player(3, season=HISTORICAL_SEASON)],
    )
    exports.export_players_by_season(spark, first, tmp_path)
    second = write_tables(tmp_path / "second", player_seasons=[player(4)])
    assert sorted_rows(
        exports.export_players_by_season(spark, second, tmp_path), "player_id"
    ) == [(3,), (4,)]
