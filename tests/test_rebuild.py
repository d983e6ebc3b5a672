import json

import numpy as np
import pandas as pd
import pytest

from podiumcast.columns import PLAYER_KEY, PROBABILITY_COLUMNS, SCORE_METRICS
from podiumcast.model.settings import BoostingSettings
from podiumcast.plans import forecasts, rebuild
from podiumcast.plans.boards import BOARD_COLUMNS
from podiumcast.sources.season_files import TEAM_FILES
from tests import brute_force
from tests.brute_force import group_by_race, first_per_key, to_tuples
from tests.helpers import assert_rows, data_files, sorted_rows


@pytest.fixture(scope="module")
def expected(dirty) -> list[dict]:
    teams = first_per_key(brute_force.records(dirty, TEAM_FILES), "team_id")
    votes = first_per_key(brute_force.votes(dirty))
    for ballot in group_by_race(votes.values()).values():
        for place, row in enumerate(
            sorted(ballot, key=lambda row: (-row["vote_points"], row["player_id"]))
        ):
            row["mvp_class"] = max(3 - place, 0)

    defaults = {
        "w": None,
        "w_pct": None,
        "vote_points": 0,
        "vote_first": 0,
        "mvp_class": 0,
    }
    players = [
        {
            **defaults,
            **teams.get((*key[:2], row["team_id"]), {}),
            **votes.get(key, {}),
            **row,
        }
        for key, row in first_per_key(brute_force.cleaned_records(dirty)).items()
    ]
    for race in group_by_race(players).values():
        values = np.array(to_tuples(race, SCORE_METRICS))
        ranges = np.ptp(values, axis=0)
        for row, normalized in zip(
            race, (values - values.min(axis=0)) / np.where(ranges, ranges, 1)
        ):
            row["composite_score"] = normalized.mean()
    return players


def build_shortlists(players: list[dict], top_n: int) -> list[dict]:
    def ranking_key(row: dict) -> tuple:
        return -round(row["composite_score"], 9), row["player_id"]

    return [
        {**row, "score_rank": rank}
        for rows in group_by_race(players).values()
        for rank, row in enumerate(sorted(rows, key=ranking_key)[:top_n], start=1)
    ]


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("rebuild")


@pytest.fixture(scope="module")
def restarted(spark, dirty, output):
    """Interrupt a build at the feature stage, rerun it, and return the result and the first run's files."""

    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rebuild, "assemble_features", interrupt)
        rebuild.rebuild_from_raw(spark, dirty, output)
    first_run_files = data_files(output)
    # Simulate a partial file left by an interrupted write.
    (output / "from_raw/features").mkdir()
    (output / "from_raw/features/part-0.parquet").write_text("half-written")
    return rebuild.rebuild_from_raw(spark, dirty, output), first_run_files


def test_restarted_build_reuses_completed_stages_and_returns_expected_rows(
    restarted, output, expected
):
    result, first_run_files = restarted
    assert first_run_files and first_run_files < data_files(output)
    assert_rows(result, to_tuples(expected, result.columns))


def test_forecast_reuses_tables_and_model(spark, dirty, restarted, output, expected):
    table_files = data_files(output)
    settings = BoostingSettings(rounds=2)
    forecast = rebuild.forecast_from_raw(spark, dirty, output, settings=settings)
    target_season = max(row["season"] for row in brute_force.votes(dirty))
    contenders = [
        row for row in build_shortlists(expected, 5) if row["season"] == target_season
    ]
    assert_rows(
        forecast.select(*PLAYER_KEY, "score_rank"),
        to_tuples(contenders, [*PLAYER_KEY, "score_rank"]),
    )
    assert np.sum(sorted_rows(forecast, *PROBABILITY_COLUMNS), axis=1) == pytest.approx(
        1
    )
    winners = {
        key for key, row in first_per_key(expected).items() if row["mvp_class"] == 3
    }
    assert (
        np.mean(
            [
                row[3] == 1
                for row in sorted_rows(forecast, *PLAYER_KEY, "win_rank")
                if row[:3] in winners
            ]
        )
        >= 0.75
    )
    assert (
        "vorp"
        not in json.loads((output / "from_raw/model/model.json").read_text())[
            "features"
        ]
    )

    files_before_rerun = data_files(output)
    rebuild.forecast_from_raw(spark, dirty, output, settings=settings)
    assert table_files < files_before_rerun == data_files(output)


@pytest.fixture
def stored(restarted, output) -> dict[str, str]:
    return {name: f"{output}/from_raw/{name}" for name in ("features", "labels")}


def test_boards_use_only_stored_tables(spark, dirty, stored, output, expected):
    table_files = data_files(output)
    board = rebuild.board_from_stored_tables(spark, dirty, output)
    assert_rows(board, to_tuples(build_shortlists(expected, 5), board.columns))
    season_board = rebuild.board_from_stored_tables(
        spark, {}, season="2010-11", top_n=3, **stored
    )
    top_three = [
        row for row in build_shortlists(expected, 3) if row["season"] == "2010-11"
    ]
    assert_rows(season_board, to_tuples(top_three, board.columns))
    assert data_files(output) == table_files


def test_report_uses_single_model_fit_on_stored_tables(
    spark, dirty, stored, output, expected, tmp_path
):
    source = {"class_maps": f"{dirty}/class_maps.parquet"}
    options = {"settings": BoostingSettings(rounds=2), **stored}
    report = rebuild.report_from_stored_tables(
        spark, source, tmp_path, votes=f"{output}/from_raw/votes", **options
    )
    target_season = max(row["season"] for row in brute_force.votes(dirty))
    board = build_shortlists(expected, 5)
    contenders = [row for row in board if row["season"] == target_season]
    assert_rows(report.select(BOARD_COLUMNS), to_tuples(contenders, BOARD_COLUMNS))
    assert set(sorted_rows(report, "n_train")) == {
        (sum(row["season"] < target_season for row in board),)
    }

    unmapped_forecast = forecasts.ranked_forecast(spark, {}, **options)
    assert_rows(
        report.select(unmapped_forecast.columns), sorted_rows(unmapped_forecast)
    )
    for name in PROBABILITY_COLUMNS:
        assert all(
            text == f"{probability:.1%}"
            for probability, text in sorted_rows(report, name, f"{name}_text")
        )
    picks = pd.concat(map(pd.read_csv, (tmp_path / "report/picks").glob("*.csv")))
    assert sorted_rows(report.where("is_pick"), "player_id") == [
        (player_id,) for player_id in sorted(picks["player_id"])
    ]


@pytest.mark.parametrize(
    "options, problem",
    [
        ({"top_n": 11}, "must be 3 to 10"),
        ({"map_name": "unheard of"}, "no class map named"),
        ({"features": "nowhere"}, "no table at nowhere"),
        ({"season": ""}, "training set is empty"),
    ],
)
def test_report_raises_descriptive_error_for_invalid_options(
    spark, dirty, stored, output, options, problem
):
    with pytest.raises((ValueError, FileNotFoundError), match=problem):
        rebuild.report_from_stored_tables(
            spark, dirty, **{**stored, "votes": f"{output}/from_raw/votes", **options}
        )
