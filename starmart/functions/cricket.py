"""Cricket rules as SQL expressions over cleaned deliveries and matches."""

from starmart.functions.text import known

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
WICKETS_PER_INNINGS = 10
SUPER_OVER_WICKETS = 2

# Wides and no-balls do not count toward the over; only wides are excluded from balls faced.
LEGAL_BALL = "extras_type NOT IN ('wides', 'noballs')"
FACED_BALL = "extras_type <> 'wides'"
BOUNDARY = "batsman_runs IN (4, 6)"

# Valid model input has 0-6 batter runs and a total equal to batter runs plus extras. VALID_RUNS is never null.
RUNS_CONSISTENT = "batsman_runs >= 0 AND extra_runs >= 0 AND total_runs = bigint(batsman_runs) + extra_runs"
VALID_RUNS = f"coalesce(batsman_runs <= 6 AND {RUNS_CONSISTENT}, false)"

# Dismissals credited to the bowler and runs charged to the bowler.
BOWLER_WICKET = (
    "(is_wicket = 1 AND dismissal_kind IN "
    "('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'))"
)
BOWLER_RUNS_CONCEDED = (
    f"(coalesce(batsman_runs, 0L) + if({LEGAL_BALL}, 0, coalesce(extra_runs, 0)))"
)

# The fielder credited with a dismissal.
FIELDED_BY = (
    "CASE WHEN dismissal_kind = 'caught and bowled' THEN bowler "
    "WHEN dismissal_kind IN ('caught', 'stumped', 'run out') THEN fielder END"
)

# The two regular innings, excluding super overs and out-of-range over numbers.
REGULAR_PLAY = f"inning IN (1, 2) AND over_no BETWEEN 0 AND {OVERS_PER_INNINGS - 1}"
PHASE = "CASE WHEN over_no < 6 THEN 'powerplay' WHEN over_no < 15 THEN 'middle' ELSE 'death' END"

# Packs (over_no, ball) into one bigint sort key that preserves order for all 32-bit values and is cheap to aggregate.
BALL_ORDER = "(shiftleft(bigint(over_no), 32) + (ball + 2147483648))"

HAS_VALID_TEAMS = f"({known('team1', 'team2')} AND team1 <> team2)"
HAS_WINNER = f"({HAS_VALID_TEAMS} AND winner IN (team1, team2))"
