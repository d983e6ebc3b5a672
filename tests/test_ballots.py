import json
import unicodedata
from collections import defaultdict

import pytest

from podiumcast.columns import PLAYER_KEY, RACE_KEY
from podiumcast.plans import ballots, steps
from podiumcast.plans.inputs_sql import VOTES
from podiumcast.sources.season_files import PLAYER_FILES
from tests import brute_force
from tests.brute_force import to_tuples
from tests.helpers import assert_rows, input_rows, sorted_rows, run_sql
from tests.odd_rows import HUGE_ID


def test_extracts_votes_from_edge_case_pages(spark, dirty, tmp_path):
    votes = ballots.extract_ballots(spark, dirty, tmp_path)
    assert sorted_rows(votes.filter("league_id = 1").drop("league_id")) == [
        ("2000-01", 1, 2, 1207, 0),
        ("2000-01", 3, 2, 5, 0),
        ("2002-03", 1, HUGE_ID, 986, 0),
        ("2002-03", 2, 3, 0, 0),
        ("2003-04", 1, 2, 9, 0),
    ]
    unmatched = spark.read.parquet(f"{tmp_path}/unmatched_ballots").filter(
        "league_id = 1"
    )
    assert sorted_rows(unmatched, "row_no", "printed_name", "vote_points") == [
        (2, "Zoë Ng", -7),
        (4, None, 0),
    ]
    skipped = spark.read.parquet(f"{tmp_path}/skipped_pages").filter("league_id = 1")
    assert sorted_rows(skipped, "season", "outcome") == [
        ("2001-02", "fetch_failed"),
        ("2004-05", "missing_columns"),
        ("2006-07", "no_table"),
        ("2007-08", "fetch_failed"),
    ]


def test_extracted_votes(spark, medium):
    result = ballots.extract_ballots(spark, medium)
    assert_rows(result, to_tuples(brute_force.votes(medium), result.columns))


def test_unmatched_names(spark, dirty):
    result = ballots.unmatched_ballot_names(spark, dirty)
    unmatched = [
        row for row in brute_force.ballot_rows(dirty) if row["player_id"] is None
    ]
    assert_rows(result, to_tuples(unmatched, result.columns))


@pytest.mark.parametrize("job", [ballots.resolved_ballot_rows, steps.ballot_counts])
def test_all_ballot_rows(spark, dirty, job):
    result = job(spark, dirty)
    assert_rows(result, to_tuples(brute_force.ballot_rows(dirty), result.columns))


def test_raw_cell_text(spark, dirty):
    columns = [*RACE_KEY, "row_no", "printed_name", "points_text", "first_text"]
    assert_rows(
        steps.ballot_texts(spark, dirty),
        to_tuples(brute_force.ballot_rows(dirty), columns),
    )


def test_cells_map_to_headers_by_position(spark, medium):
    expected = [
        (
            page["league_id"],
            page["season"],
            row_no,
            index + 1,
            header,
            [*cells[index:], None][0],
            page["in_comment"],
        )
        for page in brute_force.ballot_tables(medium)
        for row_no, cells in enumerate(page["body"] or [], start=1)
        for index, header in enumerate(page["headers"])
    ]
    assert_rows(ballots.ballot_table_cells(spark, medium), expected)


def test_flattened_headers(spark, dirty):
    pages = brute_force.ballot_tables(dirty)
    expected = [
        (p["league_id"], p["season"], *header)
        for p in pages
        for header in enumerate(p["headers"], 1)
    ]
    assert_rows(steps.ballot_headers(spark, dirty), expected)


@pytest.mark.parametrize(
    "job", [steps.visible_ballot_rows, steps.commented_ballot_rows]
)
def test_visible_and_commented_tables(spark, dirty, job):
    expected = [
        (page["league_id"], page["season"], row_no, page["page_id"], cells)
        for page in brute_force.ballot_tables(dirty)
        for row_no, cells in enumerate(page["body"] or [], start=1)
        if page["in_comment"] == (job is steps.commented_ballot_rows)
    ]
    assert_rows(
        [(*key, json.loads(cells)) for *key, cells in sorted_rows(job(spark, dirty))],
        expected,
    )


def test_page_outcomes(spark, dirty):
    races = to_tuples(input_rows(dirty, "ballot_pages"), RACE_KEY)
    expected = {race: (None, "fetch_failed", None, None, None, 0) for race in races}
    for page in brute_force.ballot_tables(dirty):
        positions = page["player_col"], page["points_col"], page["first_col"]
        outcome = (
            "no_table"
            if page["body"] is None
            else "ok" if all(positions[:2]) else "missing_columns"
        )
        expected[page["league_id"], page["season"]] = (
            page["page_id"],
            outcome,
            *positions,
            len(page["body"] or []),
        )
    assert_rows(
        ballots.ballot_page_outcomes(spark, dirty),
        [race + values for race, values in expected.items()],
    )


def _normalize_name(name: str | None) -> str:
    decomposed = unicodedata.normalize("NFKD", name or "").lower()
    return "".join(char for char in decomposed if unicodedata.category(char)[0] in "LN")


def test_roster_disambiguates_duplicate_normalized_names(spark, dirty):
    players = input_rows(dirty, "player_seasons") + brute_force.records(
        dirty, PLAYER_FILES
    )
    roster = set(to_tuples(players, PLAYER_KEY))
    entries = defaultdict(list)
    for entry in input_rows(dirty, "player_directory"):
        if normalized_name := _normalize_name(entry["full_name"]):
            entries[entry["league_id"], normalized_name].append(
                (entry["entry_id"], entry["player_id"])
            )

    expected = []
    for row in brute_force.ballot_rows(dirty):
        race, matches = (row["league_id"], row["season"]), entries[
            row["league_id"], _normalize_name(row["printed_name"])
        ]
        candidates = [
            ((*race, player_id) in roster, entry_id, player_id)
            for entry_id, player_id in matches
        ]
        on_roster, _, resolved_id = max(candidates, default=(False, None, None))
        n_candidates = len({player_id for _, player_id in matches})
        expected.append(
            (
                *race,
                row["row_no"],
                resolved_id,
                n_candidates,
                on_roster,
                row["player_id"],
            )
        )
    assert_rows(ballots.resolve_names_by_roster(spark, dirty), expected)


def test_name_suggestions(spark, dirty):
    ids_by_name = brute_force.name_ids(dirty)
    unmatched = [
        row
        for row in brute_force.ballot_rows(dirty)
        if row["printed_name"] and row["player_id"] is None
    ]
    expected = []
    for league_id, printed_name in set(
        to_tuples(unmatched, ["league_id", "printed_name"])
    ):
        candidates = sorted(
            (brute_force.edit_distance(printed_name, name), player_id, name)
            for (entry_league_id, name), player_id in ids_by_name.items()
            if entry_league_id == league_id
        )
        expected += [
            (league_id, printed_name, rank, name, player_id, distance)
            for rank, (distance, player_id, name) in enumerate(candidates[:3], start=1)
            if distance <= 2
        ]
    assert_rows(ballots.suggest_name_matches(spark, dirty), expected)


def test_vote_source_disagreements(spark, dirty):
    stored, extracted = (
        {
            key: (row["vote_points"], row["vote_first"])
            for key, row in brute_force.first_per_key(rows).items()
        }
        for rows in (run_sql(dirty, VOTES).to_pylist(), brute_force.votes(dirty))
    )
    common_races = {key[:2] for key in stored} & {key[:2] for key in extracted}
    expected = [
        key + stored.get(key, (None, None)) + extracted.get(key, (None, None))
        for key in stored | extracted
        if key[:2] in common_races and stored.get(key) != extracted.get(key)
    ]
    assert_rows(ballots.vote_source_disagreements(spark, dirty), expected)
