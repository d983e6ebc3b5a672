"""Tests for the large-input code paths for scoring and shortlisting, using synthetic players."""

import pytest

from podiumcast import sizing
from podiumcast.operators import joins
from podiumcast.plans import inputs
from tests.helpers import assert_rows, day, sorted_rows, write_tables


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write races entirely below or above the medians, with and without nulls, a large race, and null race keys."""
    points_by_league = {
        0: [1, 2, None],
        1: [900, 950, float("nan")],
        2: [3, 5, 4],
        3: [None, None],
        None: [7, 8, None],
    }
    points_by_league[4] = [*range(100, 140), None]
    players = [
        {
            "league_id": league_id,
            "player_id": i,
            "team_id": i % 2,
            "pts": pts,
            "reb": i % 3 or None,
        }
        for league_id, values in points_by_league.items()
        for i, pts in enumerate(values)
    ]
    stale_records = [
        {**player, "pts": -50, "fetched_at": day(1, 2000)} for player in players[::2]
    ]
    return write_tables(
        tmp_path_factory.mktemp("races"),
        player_seasons=[
            *players,
            *stale_records,
            *players[::3],
            {"season": None, "player_id": 1, "pts": 6},
        ],
        award_votes=[
            {**player, "vote_points": 5 + player["player_id"]}
            for player in players[::2]
        ],
    )


def test_precomputed_ranges_give_same_scores_as_post_imputation_ranges(
    spark, source, monkeypatch
):
    expected = inputs.read_player_features(spark, source).toArrow()
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    actual = inputs.read_player_features(spark, source).toArrow()
    assert actual.schema == expected.schema
    assert_rows(actual, sorted_rows(expected))
    assert [
        pts_norm
        for league_id, pts_norm in sorted_rows(actual, "league_id", "pts_norm")
        if league_id == 2
    ] == [0, 0.5, 1]


def test_materialized_players_are_scored_without_extra_shuffle(
    spark, source, as_if_large
):
    plan = (
        inputs.read_player_features(spark, source)._jdf.queryExecution().simpleString()
    )
    assert "Exchange" not in plan and "Join" not in plan
