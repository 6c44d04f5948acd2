"""Small source tables with a much higher error rate than any real feed.

All data, including the deliberately corrupted values, is synthetic.
"""

import random
from datetime import UTC, date, datetime, timedelta

from starmart.schema import DELIVERY_COLUMNS, MATCH_COLUMNS
from tests.rows import (
    BALL_HEADER,
    MATCH_HEADER,
    as_line,
    ball,
    match,
    parse_staging_row,
)

# The last two sort one way by code point and the other way in UTF-16.
TEAMS = ["Reds", "Blues", "Greens", "reds", "Ａ Side", "\U0001f3cf Side"]
PLAYERS = [
    "A Ash",
    "a ash",
    "A. Ash",
    "A Asch",
    "Á Ash",
    "B Birch",
    "B Birch",
    "C Cedar",
    "D Dale\t",
    "E Elm",
    "-",
]
UMPIRES = ["U One", "U Two", "U Three"]
VENUES = [
    "Oval",
    "Dome",
    '"Park, East"',
    '"The ""Bowl"", North"',
    "V,,b",
    "V,a,b,c,d,e",
    "V,a,b,c,d,e,f",
    "W" * 301,
]
DISMISSALS = [
    "caught",
    "bowled",
    "run out",
    "stumped",
    "caught and bowled",
    "retired hurt",
    "Caught",
    None,
]

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    " NA ",
    "na",
    "x" * 201,
    "\U0001f3cf" * 60,
    'say "so"',
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NA",
    " NA",
    "x",
    "-1",
    "+2",
    " 3 ",
    "007",
    "1.0",
    "1e2",
    "4\t",
    "٤",
    "NaN",
    "64",
]
EDGE_CASE_NUMBERS += [
    "2147483647",
    "-2147483648",
    "2147483648",
    "9223372036854775808",
    "9.25",
    "-.05",
    "999.95",
    "5.",
]
EDGE_CASE_DATES = [
    None,
    "NA",
    "TBD",
    "2020",
    "2021-02-30",
    "2020-1-5",
    " 2020-02-29 ",
    "0000-01-01",
    "0001-01-01",
]
EDGE_CASE_DATES += ["1582-10-10", "9999-12-31", "2020-01-01T10:00"]
NUMERIC_COLUMNS = {
    "id",
    "season",
    "result_margin",
    "target_runs",
    "target_overs",
    "match_id",
    "inning",
    "over_no",
}
NUMERIC_COLUMNS |= {"ball", "batsman_runs", "extra_runs", "total_runs"}


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    matches = [
        parse_staging_row(as_line(_generate_match(rng)), MATCH_COLUMNS)
        for _ in range(150)
    ]
    matches += [
        *rng.sample(matches, 8),
        parse_staging_row(MATCH_HEADER, MATCH_COLUMNS),
        dict.fromkeys(MATCH_COLUMNS),
    ]
    matches += [
        match(id=200, result_margin="9\n", umpire2=None),
        match(id="201\n"),
        match(id=2**63 - 1),
    ]
    deliveries = [
        row for match_id in range(1, 25) for row in _generate_deliveries(rng, match_id)
    ]
    deliveries += [
        *rng.sample(deliveries, 40),
        *[deliveries[5]] * 300,
        parse_staging_row(BALL_HEADER, DELIVERY_COLUMNS),
    ]
    rng.shuffle(deliveries)
    curated_names = {
        "A Ash": "Alex Ash",
        "C Cedar": "Alex Ash",
        "E Elm": "E Elm",
        "Z Yew": "B Birch",
        "NA": "N A",
        " F ": "",
    }
    return {
        "raw_matches": matches,
        "raw_deliveries": deliveries,
        "match_lines": _generate_file_lines(
            rng, MATCH_HEADER, lambda: [_generate_match(rng) for _ in range(25)]
        ),
        "delivery_lines": _generate_file_lines(
            rng,
            BALL_HEADER,
            lambda: _generate_deliveries(rng, rng.randint(22, 27))
            + _generate_deliveries(rng, 30)[:9],
        ),
        "live_deliveries": _generate_feed_events(rng),
        "player_names": [
            {"player_name": short_name, "player_fullname": full_name}
            for short_name, full_name in curated_names.items()
        ],
        "team_renames": _generate_renames(rng),
    }


def _corrupt_row(rng: random.Random, row: dict, probability: float) -> dict:
    for column, value in row.items():
        if rng.random() < probability:
            edge_cases = (
                EDGE_CASE_DATES
                if column == "match_date"
                else (
                    EDGE_CASE_NUMBERS
                    if column in NUMERIC_COLUMNS
                    else EDGE_CASE_STRINGS
                )
            )
            row[column] = rng.choice(edge_cases)
        elif value and rng.random() < probability:
            row[column] = f" {value}  "
    return row


def _generate_match(rng: random.Random) -> dict:
    teams = rng.choices(TEAMS, k=2)
    year = rng.randint(2021, 2024)
    row = match(
        id=rng.choice(["", "0"] + [""] * 8) + str(rng.randint(1, 70)),
        season=rng.choice([year, year, f"{year}/25", "21/22"]),
        city=rng.choice(["Alton", "Brook", "Unknown City", None]),
        match_date=date(year, 5, rng.randint(1, 3)),
        match_type=rng.choice(["League", "League", "Final"]),
        player_of_match=rng.choice([*PLAYERS, "Only Awarded"]),
        venue=rng.choice(VENUES),
        team1=teams[0],
        team2=teams[1],
        toss_winner=rng.choice([*teams, "Strangers"]),
        winner=rng.choice([*teams, min(teams), min(teams), "NA", "Old 3"]),
        result=rng.choice(["runs", "wickets", "tie"]),
        target_runs=rng.randint(40, 90),
        method=rng.choice(["NA", "NA", "D/L"]),
        umpire1=rng.choice(UMPIRES),
        umpire2=rng.choice(UMPIRES),
    )
    return _corrupt_row(rng, row, 0.06)


def _generate_deliveries(rng: random.Random, match_id: int) -> list[dict]:
    rows = []
    for inning in range(1, rng.choice([3, 3, 4])):
        batting_team, bowling_team = rng.sample(TEAMS, 2)
        batters = rng.sample(PLAYERS, rng.choice([2, 9]))
        for over_no in (0, 5, 6, 14, 15):
            bowler = rng.choice(PLAYERS)
            run_choices = rng.choice([[0], [0, 1, 2, 4, 6], [6], [6]])
            for ball_no in range(1, 7):
                runs = rng.choice(run_choices)
                extras_type = rng.choice([None] * 12 + ["wides", "noballs", "byes"])
                row = ball(
                    runs,
                    match_id=match_id,
                    inning=inning,
                    over_no=over_no,
                    ball=ball_no,
                    bowler=bowler,
                )
                row.update(
                    batting_team=batting_team,
                    bowling_team=bowling_team,
                    extras_type=extras_type,
                )
                row.update(batter=rng.choice(batters), non_striker=rng.choice(batters))
                if extras_type:
                    row.update(extra_runs="1", total_runs=str(runs + 1))
                if rng.random() < 0.1:
                    row.update(
                        is_wicket=rng.choice(["1", "TRUE", " yes", "Y"]),
                        player_dismissed=rng.choice(batters),
                    )
                    row.update(
                        dismissal_kind=rng.choice(DISMISSALS),
                        fielder=rng.choice([*PLAYERS, "E Elm,C Cedar"]),
                    )
                rows.append(_corrupt_row(rng, row, 0.02))
    return rows


def _generate_file_lines(rng: random.Random, header: str, generate_rows) -> list[dict]:
    malformed_lines = [
        "",
        "  ",
        "\t",
        header,
        "5,too,short",
        ",,,",
        "a\rb",
        "\x00,z",
        '6,"unclosed',
    ]
    lines_by_file = {3: [header], 4: ["", header]}
    for file_id in (9, 10, 2**40):
        lines = [*map(as_line, generate_rows()), *malformed_lines]
        rng.shuffle(lines)
        lines_by_file[file_id] = [
            line + ("\r" if file_id == 10 else "") for line in (header, *lines)
        ]
    numbered_lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return rng.sample(numbered_lines, len(numbered_lines))


def _generate_feed_events(rng: random.Random) -> list[dict]:
    """Generate events in random order so that corrections and duplicates can land in any batch."""
    events = []
    for match_id in (1, 2, 3, 500):
        event_time = datetime(2024, 5, 1, 10, tzinfo=UTC)
        for row in _generate_deliveries(rng, match_id):
            event_time += timedelta(
                seconds=rng.choice([0, 30, 30, 300, 400, 600, 600.000001, 1800.5])
            )
            overrides = {
                "bowler": rng.choice(PLAYERS),
                "batting_team": rng.choice(TEAMS),
                "total_runs": "3",
            }
            corrections = [
                _corrupt_row(rng, {**row, **overrides}, 0.03)
                for _ in range(rng.choice([0, 0, 0, 1, 2]))
            ]
            for version in (row, *corrections):
                bowled_at = rng.choice(
                    [event_time] * 10 + [None, event_time + timedelta(minutes=7)]
                )
                sent_at = event_time + timedelta(seconds=rng.choice([-5, 2, 2, 90_000]))
                events.append(
                    {
                        "event_id": len(events) * 3 - 50,
                        "bowled_at": bowled_at,
                        "sent_at": sent_at,
                        **version,
                    }
                )
    events += rng.sample(events, 60)
    return rng.sample(events, len(events))


def _generate_renames(rng: random.Random) -> list[dict]:
    pairs = [(f"Old {n}", f"Old {n + 1}") for n in range(12)]
    pairs += [
        ("Old 12", " Reds "),
        ("Blues", "Old 0"),
        ("Old 5", "Old 2"),
        ("Greens", "Greens"),
        ("reds", "NA"),
    ]
    pairs += [(None, "Greens"), ("reds", ""), ("Old 12", " Reds ")]
    rename_dates = [None, date(1990, 1, 1), date(2010, 1, 1)]
    return [
        {"old_name": old, "new_name": new, "renamed_on": rng.choice(rename_dates)}
        for old, new in pairs
    ]
