"""Source feed schemas and column groups shared across jobs."""

from collections.abc import Iterable

# The fields of a match file, in file order.
MATCH_COLUMNS = (
    "id",
    "season",
    "city",
    "match_date",
    "match_type",
    "player_of_match",
    "venue",
    "team1",
    "team2",
    "toss_winner",
    "toss_decision",
    "winner",
    "result",
    "result_margin",
    "target_runs",
    "target_overs",
    "super_over",
    "method",
    "umpire1",
    "umpire2",
)

# The fields of a ball-by-ball file, in file order.
DELIVERY_COLUMNS = (
    "match_id",
    "inning",
    "batting_team",
    "bowling_team",
    "over_no",
    "ball",
    "batter",
    "bowler",
    "non_striker",
    "batsman_runs",
    "extra_runs",
    "total_runs",
    "extras_type",
    "is_wicket",
    "player_dismissed",
    "dismissal_kind",
    "fielder",
)

INNINGS_KEYS = ("match_id", "inning")
OVER = (*INNINGS_KEYS, "over_no")
POSITION_KEYS = (*OVER, "ball")

TEAM_ROLES = ("batting_team", "bowling_team")
PLAYER_ROLES = ("batter", "bowler", "non_striker", "player_dismissed", "fielder")


def build_string_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema in which every column is a nullable string."""
    return ", ".join(f"{column} string" for column in columns)


LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
FEED_SCHEMA = f"event_id bigint, bowled_at timestamp, sent_at timestamp, {build_string_schema(DELIVERY_COLUMNS)}"
PLAYER_NAMES_SCHEMA = "player_name string, player_fullname string"
TEAM_RENAMES_SCHEMA = "old_name string, new_name string, renamed_on date"
