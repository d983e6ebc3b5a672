import pytest

from podiumcast.plans import cleaning, ingest, steps
from podiumcast.plans.inputs import read_player_records
from podiumcast.plans.inputs_sql import PLAYERS
from podiumcast.sources import season_files
from podiumcast.sources.season_files import PLAYER_FILES, TEAM_FILES
from podiumcast.sources.sinks import read_csv
from tests import brute_force
from tests.brute_force import to_tuples
from tests.helpers import (
    assert_rows,
    data_files,
    day,
    sorted_rows,
    run_sql,
    write_tables,
)
from tests.odd_rows import PLAYER_HEADER, download


@pytest.mark.parametrize(
    "job, kind",
    [
        (ingest.scan_player_files, PLAYER_FILES),
        (ingest.scan_team_files, TEAM_FILES),
        (cleaning.clean_team_files, TEAM_FILES),
    ],
)
def test_csv_fields_are_mapped_by_header_name(spark, dirty, job, kind):
    result = job(spark, dirty)
    assert_rows(result, to_tuples(brute_force.records(dirty, kind), result.columns))


def test_chunked_parsing_preserves_record_numbers(
    spark, dirty, monkeypatch, as_if_large
):
    monkeypatch.setattr(season_files, "RECORDS_PER_CHUNK", 3)
    result = read_player_records(spark, dirty)
    assert_rows(
        result, to_tuples(brute_force.records(dirty, PLAYER_FILES), result.columns)
    )


def test_clean_player_files_writes_records_and_reports_issues(
    spark, dirty, tmp_path, caplog
):
    result = cleaning.clean_player_files(spark, dirty, tmp_path)
    expected = to_tuples(brute_force.cleaned_records(dirty), result.columns)
    assert_rows(result, expected)
    assert_rows(read_csv(spark, tmp_path / "player_records", result.schema), expected)

    rejected = spark.read.parquet(f"{tmp_path}/rejected_players").filter(
        "file_id = -16"
    )
    assert sorted_rows(rejected, "record_no", "reject_reason", "record_text") == [
        (2, "too_many_fields", "1,2,3,4"),
        (3, "bad_player_id", "6,TOTAL"),
    ]
    assert "VORP" in caplog.text and "header-only" in caplog.text


def test_imputation_alone_preserves_original_units(spark, dirty):
    result = steps.filled_player_records(spark, dirty)
    assert_rows(result, to_tuples(brute_force.filled_records(dirty), result.columns))


def test_typed_rows_and_file_records_are_unioned_by_name(spark, dirty):
    result = steps.all_player_rows(spark, dirty)
    rows = run_sql(dirty, PLAYERS).to_pylist() + brute_force.records(
        dirty, PLAYER_FILES
    )
    assert_rows(result, [map(row.get, result.columns) for row in rows])


def test_file_audit(spark, dirty):
    expected = []
    for file in brute_force.current_files(dirty):
        if kind := {"players": PLAYER_FILES, "teams": TEAM_FILES}.get(file["folder"]):
            header, *rows = brute_force.split_csv(file["csv_text"]) or [[]]
            if not file["file_name"].endswith(".csv"):
                finding = "not_csv", 0, 0, None
            elif not rows:
                finding = "no_records" if file["csv_text"] else "zero_bytes", 0, 0, None
            else:
                outcome = (
                    "ok" if set(kind.required) <= set(header) else "missing_required"
                )
                n_rejected = len(rows) - len(brute_force.file_records(file, kind))
                finding = (
                    outcome,
                    len(rows),
                    n_rejected,
                    ",".join(sorted(set(kind.wanted) - set(header))),
                )
            expected.append(
                (file["league_id"], file["folder"], file["file_name"], *finding)
            )
    assert_rows(ingest.season_file_audit(spark, dirty), expected)


@pytest.mark.parametrize(
    "job, texts, problem",
    [
        (ingest.scan_player_files, [None], "has a record"),
        (ingest.scan_player_files, ["", PLAYER_HEADER], "has a record"),
        (cleaning.clean_player_files, ["", PLAYER_HEADER], "has a record"),
        (
            cleaning.clean_player_files,
            ["PLAYER_ID,TEAM_ID\n1,2", PLAYER_HEADER],
            "required columns: PLAYER_NAME",
        ),
    ],
)
def test_job_fails_on_empty_or_invalid_files(spark, tmp_path, job, texts, problem):
    files = [
        download(file_id, text, f"{file_id}.csv") for file_id, text in enumerate(texts)
    ]
    with pytest.raises(ValueError, match=problem):
        job(spark, write_tables(tmp_path, season_files=files))


def test_landing_replaces_only_files_with_newer_successful_downloads(spark, tmp_path):
    first_batch = [
        download(1, "a", fetched_at=day(5)),
        download(2, "b", league_id=2),
        download(3, "c", "2001-02.csv"),
    ]
    ingest.land_season_files(
        spark, write_tables(tmp_path / "first", season_files=first_batch), tmp_path
    )
    unchanged_partition = tmp_path / "raw/feed=players/season_folder=2001-02"
    files_before = data_files(unchanged_partition)

    second_batch = [
        download(4, "older", fetched_at=day(4)),
        download(5, "", league_id=2, fetched_at=day(6)),
        download(6, None, "2001-02.csv", fetched_at=day(6), fetch_error="timeout"),
    ]
    stored = ingest.land_season_files(
        spark, write_tables(tmp_path / "later", season_files=second_batch), tmp_path
    )
    assert sorted_rows(stored, "file_id", "n_bytes") == [(1, 1), (3, 1), (5, 0)]
    assert files_before and data_files(unchanged_partition) == files_before
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/failed_downloads"), "fetch_error"
    ) == [("timeout",)]


def test_scan_with_reused_output_returns_only_current_files_regardless_of_name(
    spark, tmp_path
):
    long_season = "Сезон" * 30
    for season in ("2000-01", long_season):
        source = write_tables(
            tmp_path / "in",
            season_files=[download(1, PLAYER_HEADER + "1,A", f"{season}.csv")],
        )
        assert sorted_rows(
            ingest.scan_player_files(spark, source, tmp_path), "season", "player_id"
        ) == [(season, 1)]
