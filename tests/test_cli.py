import pandas as pd
import pytest

from podiumcast import cli
from podiumcast.jobs import JOBS
from podiumcast.model.settings import BoostingSettings


def test_options_map_to_job_kwargs():
    command = "train_award_model --source in --output out --top-n 7 --rounds 3 --exclude pts reb"
    job_kwargs = cli.build_job_kwargs(cli.build_parser().parse_args(command.split()))
    assert job_kwargs["settings"] == BoostingSettings(rounds=3)
    assert (job_kwargs["output"], job_kwargs["top_n"], job_kwargs["exclude"]) == (
        "out",
        7,
        ["pts", "reb"],
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_input_error_is_reported_without_traceback(spark, tmp_path, caplog):
    assert cli.main(["ballot_seasons", "--source", str(tmp_path)]) == 1
    assert "award_votes is missing" in caplog.text


def _read_csv_output(output_dir) -> list[list]:
    return sorted(
        pd.concat(map(pd.read_csv, output_dir.glob("*.csv")))
        .dropna(axis=1)
        .values.tolist()
    )


def test_reads_single_league_votes_from_csv(spark, tmp_path):
    votes_path = tmp_path / "votes.csv"
    votes_path.write_text(
        "PLAYER_ID,SEASON,VOTE_POINTS,VOTE_FIRST\n1,2000-01,5,0\n2,2000-01,9,1\n"
    )
    assert (
        cli.main(
            [
                "podium_labels",
                "--table",
                f"award_votes={votes_path}",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert _read_csv_output(tmp_path / "podium") == [
        [0, "2000-01", 1, 2],
        [0, "2000-01", 2, 3],
    ]


def test_reads_single_league_season_files_from_directory(spark, tmp_path):
    teams_dir = tmp_path / "raw/teams"
    teams_dir.mkdir(parents=True)
    (teams_dir / "2000-01.csv").write_text("TEAM_ID,W\n1,56.0\n")
    (teams_dir / "2001-02.csv").write_text("W,TEAM_ID\n7,1\n")
    path_args = [
        "--table",
        f"season_files={teams_dir.parent}",
        "--output",
        f"{tmp_path}/out",
    ]
    assert (
        cli.main(
            [
                "clean_team_files",
                *path_args,
                "--result",
                f"{tmp_path}/result",
                "--result-format=csv",
            ]
        )
        == 0
    )
    assert _read_csv_output(tmp_path / "result") == [
        [0, "2000-01", 1, 1, 56.0],
        [0, "2001-02", 1, 1, 7.0],
    ]
