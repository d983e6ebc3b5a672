"""Edge-case rows for every input table. All names, values and malformed strings are synthetic."""

from datetime import datetime, timedelta
from math import inf, nan

from tests.helpers import day

HUGE_ID = 2**63 - 1
NEW_YEAR = datetime(2024, 1, 1)
LATE_EVENING = datetime(2001, 6, 1, 23, 30)
EDGE_CASE_SEASONS = ["", "a/b=c%20 '", "2000–01", "2000-02", "other"]


def player(player_id: int, pts=None, reb=None, ast=None, **others) -> dict:
    base_row = {
        "player_id": player_id,
        "player_name": f"Player {player_id}",
        "team_id": 10,
    }
    return {**base_row, "pts": pts, "reb": reb, "ast": ast, **others}


def vote(player_id: int, points, first_place_votes=0, **others) -> dict:
    return {
        "player_id": player_id,
        "vote_points": points,
        "vote_first": first_place_votes,
        **others,
    }


def download(
    file_id: int,
    csv_text: str | None,
    file_name="2000-01.csv",
    folder="players",
    **others,
) -> dict:
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": file_name,
        "csv_text": csv_text,
        **others,
    }


def ballot(
    *rows: tuple, headers=("Player", "First", "Pts Won"), opening_tag='<table id="mvp">'
) -> str:
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>"
        for row in (headers, *rows)
    )
    return f'{opening_tag}<tr><th></th><th colspan="2">Voting</th></tr>{body}</table>'


def page(page_id: int, html: str | None, status: int | None = 200, **others) -> dict:
    return {
        "page_id": page_id,
        "page_url": "/awards",
        "http_status": status,
        "html": html,
        **others,
    }


def entry(entry_id: int, player_id: int, name: str | None, **others) -> dict:
    return {"entry_id": entry_id, "player_id": player_id, "full_name": name, **others}


PLAYER_HEADER = "PLAYER_ID,PLAYER_NAME,TEAM_ID,PTS\n"

EDGE_CASE_ROWS = {
    "player_seasons": [
        *[player(1, 30.0, 5.0, 4.0)] * 3,
        player(2, 99.0, 9.0, 9.0),
        player(2, 20.0, None, 4.0, fetched_at=day(2), player_name=""),
        player(
            3, nan, inf, -inf, player_name='  "Quoted", \\ and\r\nbroken ', team_id=None
        ),
        player(4, player_name=None, team_id=404),
        player(
            -5,
            10.0,
            0.0,
            4.0,
            gp=-1.0,
            fg_pct=45.0,
            player_name="   ",
            fetched_at=LATE_EVENING,
        ),
        player(HUGE_ID, 10.0, 0.0, 4.0, fetched_at=NEW_YEAR),
        player(
            HUGE_ID, 11.0, 0.0, 4.0, fetched_at=NEW_YEAR - timedelta(microseconds=1)
        ),
        *[
            player(player_id, 7.0, 7.0, 7.0, season="2001-02")
            for player_id in range(1, 13)
        ],
        *[player(player_id, season="2003-04") for player_id in (1, 2)],
        *[
            player(1, 1.0, 2.0, 3.0, season=season, league_id=-2)
            for season in EDGE_CASE_SEASONS
        ],
        player(2, 5.0, 2.0, 1.0, season="", league_id=-2, fetched_at=day(1, 2025)),
    ],
    "team_seasons": [
        *[{"team_id": 10, "w": 50.0, "w_pct": 0.61}] * 2,
        *[
            {
                "team_id": 10,
                "w": nan,
                "w_pct": 0.5,
                "fetched_at": LATE_EVENING + timedelta(seconds=seconds),
            }
            for seconds in (-1, 0, 3600, 3600.000001)
        ],
        {"team_id": 11, "season": "1985-86"},
        *[
            {"team_id": 10, "w": 1.0, "league_id": -2, "season": season}
            for season in EDGE_CASE_SEASONS
        ],
        {
            "team_id": 12,
            "w": inf,
            "league_id": -2,
            "season": "",
            "fetched_at": datetime(2025, 1, 1),
        },
    ],
    "award_votes": [
        *[vote(1, 100, 10)] * 2,
        vote(1, 100, 9),
        vote(1, None, 99),
        vote(2, 500, 50),
        vote(2, 50, None, fetched_at=day(2)),
        vote(3, 50, 1),
        vote(777, 900, 90),
        vote(1, None, None, season="2001-02"),
        vote(2, 0, season="2001-02"),
        vote(1, 2**40, season="1990-91", fetched_at=NEW_YEAR),
        vote(-5, 1, season="", league_id=-2),
    ],
    "manual_podium": [
        *[{"player_id": 1, "mvp_class": mvp_class} for mvp_class in (3, 3, 1, None)],
        {"player_id": 2, "mvp_class": -1},
        {"player_id": 3, "mvp_class": 4},
        {"player_id": 4, "mvp_class": None},
        {"player_id": None, "mvp_class": 3},
        {"player_id": 1, "mvp_class": 2, "season": None},
        {"player_id": 1, "mvp_class": 2, "season": "2000-01 "},
    ],
    "player_directory": [
        entry(-9, 1, "Ann Lee"),
        entry(-8, 2, "Ann Lee", is_active=False),
        entry(-7, 3, "Zoe Ng", first_name="NA", last_name="null"),
        entry(-6, 4, "", first_name=" padded\t", last_name='"'),
        entry(-5, 5, None, first_name="a\r\nb\rc\nd", last_name="ends in \\"),
        entry(-4, HUGE_ID, "Bo O'Day", first_name="#1", last_name="\r"),
    ],
    "season_files": [
        download(-20, PLAYER_HEADER + "9,Superseded,10,1"),
        *[
            download(
                -19,
                PLAYER_HEADER
                + '1,"Lee, ""Ann""\nJr",10, 1e1 \n\n1,Twice,10,3\n3.0,,x,inf',
            )
        ]
        * 2,
        download(-18, None, fetch_error="timeout", fetched_at=day(9)),
        download(-17, None, "1999-00.csv", fetch_error="timeout"),
        download(
            -16,
            "\N{BYTE ORDER MARK}PTS,PLAYER_ID,PTS\r\n5,7\r\n1,2,3,4\r\n6,TOTAL\r\n",
            "2001-02.csv",
        ),
        download(-15, "", "2002-03.csv"),
        download(-14, PLAYER_HEADER, "2003-04.csv"),
        download(-13, "\n\n", "2004-05.csv"),
        download(-12, "player_id\n1", "2005-06.csv"),
        download(-11, PLAYER_HEADER + "1,A,1,1", "2006-07.CSV"),
        *[
            download(-10 + index, PLAYER_HEADER + f"{HUGE_ID},A", file_name)
            for index, file_name in enumerate([".csv", "_a+b %41.csv", "../ö:*.csv"])
        ],
        download(-5, "W,TEAM_ID\n56.0,10\n1,10\n2,1.5", folder="teams"),
        download(-4, "anything", "", folder=""),
        download(-3, "TEAM_ID\n1", "2001-02.csv", folder="ballots"),
    ],
    "ballot_pages": [
        page(-20, ballot(("Zoe Ng", 1, 1))),
        *[
            page(
                -19,
                ballot(
                    ("Ann Lee", "12*", "1,207"),
                    ("Zoë Ng", 1, -7.9),
                    ("Ann Lee", 0, 5),
                    (),
                ),
            )
        ]
        * 2,
        page(-18, ballot(("Zoe Ng", 2, 2)), 404, fetched_at=day(9)),
        page(-17, None, None, season="2001-02"),
        page(
            -16,
            f"<!-- {ballot(('Bo O&#x27;Day', 'n/a', '986.0'), ('Zoe Ng',))} -->",
            season="2002-03",
        ),
        page(
            -15, ballot(("Ann Lee", 9), headers=("Player", "Pts Won")), season="2003-04"
        ),
        page(
            -14,
            ballot(("Ann Lee", 9, 9), headers=("Name", "First", "Pts Won")),
            season="2004-05",
        ),
        page(-13, ballot(), season="2005-06"),
        page(-12, "", season="2006-07"),
        page(-11, ballot(("Zoe Ng", 3, 3)), None, season="2007-08"),
    ],
    "board_requests": [
        {"request_id": -index, "requested_at": day(1), **request}
        for index, request in enumerate(
            [
                {},
                {"season": None, "top_n": 10},
                {"top_n": 2},
                {"top_n": 11},
                {"league_id": None},
                {"league_id": 404, "season": None},
                {"season": "2003-04"},
                {"season": "1990-91"},
            ],
            start=1,
        )
        for _ in range(2)
    ],
    "class_maps": [
        {"map_name": f"odd {index}", "json_text": text}
        for index, text in enumerate(
            [
                "{}",
                '{"-1": -2147483648, "007": 7}',
                '{"1": 0, "01": 1}',
                '{"1": 0, "1": 1}',
                '{"1": 1.0}',
                '{"1": "1"}',
                '{"1": null}',
                '{"1": 2147483648, "2": 1}',
                '{"2147483648": 1}',
                '{" 1": 1}',
                "{'1': 1}",
                '{"1": 1} {"2": 2}',
            ]
        )
    ],
}
