"""Check reports for a small synthetic league against manually calculated values.

In both seasons, four players have 40, 30, 20 and 10 each of points, rebounds and assists, which normalize
to 1, 2/3, 1/3 and 0. Including the normalized votes, the composite scores multiplied by five are:

    2000-01   player 1: 3 + 1/2 + 1/4    2: 2 + 1/4    3: 1    4: 0 + 1 + 1    podium 4, 1, 2
    2001-02   player 1: 3 + 1 + 1        2: 2 + 1/2    3: 1    4: 0            podium 1, 2, and 9 without statistics
"""

import pytest

from podiumcast.plans import audits, boards, careers, diagnostics
from tests.helpers import assert_rows, day, sorted_rows, write_tables
from tests.odd_rows import player, vote

FIRST, SECOND = "2000-01", "2001-02"


@pytest.fixture(scope="module")
def league(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("league"),
        player_seasons=[
            player(i, *[50.0 - 10 * i] * 3, season=season)
            for i in (1, 2, 3, 4)
            for season in (FIRST, SECOND)
        ],
        team_seasons=[{"team_id": 10, "w_pct": 0.5}, {"team_id": 11, "season": SECOND}],
        award_votes=[
            vote(4, 80, 4, fetched_at=day(1, 2024)),
            vote(1, 40, 1),
            vote(2, 20, 0),
            *[
                vote(*vote_args, season=SECOND)
                for vote_args in [(1, 60, 5), (2, 30, 0), (9, 10, 0)]
            ],
        ],
    )


def test_race_margins(spark, league):
    margins = careers.race_margins(spark, league)
    assert_rows(
        margins, [(1, FIRST, 4, 1, 40, 4 / 7, 0.8), (1, SECOND, 1, 2, 30, 0.6, 1.0)]
    )


def test_prior_season_features(spark, league):
    history = careers.prior_season_features(spark, league).drop("league_id")
    assert_rows(
        history,
        [
            *[
                (FIRST, player_id, None, None, None, None, 0, 0, 0)
                for player_id in (1, 2, 3, 4)
            ],
            (SECOND, 1, FIRST, 0.75, 40, 2, 1, 1, 0),
            (SECOND, 2, FIRST, 0.45, 20, 1, 1, 1, 0),
            (SECOND, 3, FIRST, 0.2, 0, 0, 1, 0, 0),
            (SECOND, 4, FIRST, 0.4, 80, 3, 1, 1, 1),
        ],
    )


def test_late_arriving_vote_adds_winner_to_shortlist(spark, league):
    changes = boards.shortlist_changes(spark, league, top_n=3)
    assert sorted_rows(changes) == [
        (1, FIRST, 3, 3, None, "left"),
        (1, FIRST, 4, None, 3, "entered"),
    ]


def test_small_box_score_shortlist_misses_low_ranked_winner(spark, league):
    recall = diagnostics.shortlist_recall(spark, league).filter(
        "mvp_class = 3 AND top_n <= 4"
    )
    assert sorted_rows(recall, "scoring", "top_n", "n_players", "recall") == [
        ("box", 3, 2, 0.5),
        ("box", 4, 2, 1.0),
        ("composite", 3, 2, 1.0),
        ("composite", 4, 2, 1.0),
    ]


def test_baseline_pick_accuracy(spark, league):
    assert sorted_rows(
        diagnostics.baseline_pick_accuracy(spark, league),
        "baseline",
        "season",
        "n_hits",
    ) == [
        ("box", FIRST, 0),
        ("box", SECOND, 1),
        ("composite", FIRST, 0),
        ("composite", SECOND, 1),
        ("last_winner", FIRST, 0),
        ("last_winner", SECOND, 0),
    ]


def test_class_balance(spark, league):
    assert sorted_rows(
        diagnostics.training_class_balance(spark, league).filter("top_n <= 4")
    ) == [
        (FIRST, 3, 0, 0, 0, 0, 0, False),
        (FIRST, 4, 0, 0, 0, 0, 0, False),
        (SECOND, 3, 3, 0, 1, 1, 1, False),
        (SECOND, 4, 4, 1, 1, 1, 1, True),
    ]


def test_join_coverage(spark, league):
    coverage = audits.join_coverage_audit(spark, league)
    assert sorted_rows(coverage) == [
        (1, FIRST, 4, 0, 0, 3, 0, 0),
        (1, SECOND, 4, 4, 1, 3, 1, 1),
    ]


def test_feature_drift(spark, league):
    drift = diagnostics.feature_drift(spark, league).filter(
        "feature IN ('vote_points', 'w_pct', 'pts_norm')"
    )
    assert_rows(
        drift,
        [
            ("vote_points", 35.0, 22.5, -12.5 / 875**0.5, 0.0, 0.0),
            ("w_pct", 0.5, None, None, 0.0, 1.0),
            ("pts_norm", 0.5, 0.5, 0.0, 0.0, 0.0),
        ],
    )
