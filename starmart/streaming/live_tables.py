"""Aggregates that are updated incrementally during play: scores, bowling, yearly runs and scoring windows."""

from pyspark.sql import DataFrame

from starmart import tables
from starmart.functions.cricket import BOUNDARY, LEGAL_BALL
from starmart.functions.measures import total
from starmart.functions.text import known
from starmart.gold.marts import BOWLING_METRICS, MIN_BALLS_BOWLED
from starmart.gold.names import with_display_name
from starmart.operators.merges import add_to_totals, merge_rows, filter_by_keys
from starmart.operators.relational import with_columns, aggregate_by
from starmart.schema import INNINGS_KEYS
from starmart.silver.matches import get_match_dates
from starmart.storage.warehouse import Warehouse
from starmart.streaming.corrections import LiveTable

WINDOW_DURATION = "10 minutes"
SLIDE_DURATION = "5 minutes"

_TEAM_MATCH_RUNS = "live.team_match_runs"


def _update_scores(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply signed changes to the innings scores.

    Maxima need no retraction: positions are never deleted, and a correction sorts after the event it replaces.
    """
    deltas_df = changes.selectExpr(
        *INNINGS_KEYS,
        "sign AS balls",
        "sign * total_runs AS runs",
        "sign * is_wicket AS wickets",
        f"if({LEGAL_BALL}, sign, 0) AS legal_balls",
        "struct(over_no, ball, sent_at, event_id, batter, bowler) AS latest",
        "sent_at AS updated_at",
    )
    add_to_totals(
        warehouse,
        SCORES.name,
        INNINGS_KEYS,
        deltas_df,
        highest=["latest", "updated_at"],
    )


def _update_bowling(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply signed changes to the bowling totals.

    Non-null values are also counted, so that a sum reverts to null when its last value is retracted.
    """
    deltas_df = changes.filter(known("bowler")).selectExpr(
        "bowler AS player_name",
        "sign AS balls_bowled",
        "sign * is_wicket AS total_wickets",
        "sign * total_runs AS runs",
        "sign * extra_runs AS extras",
        "if(total_runs IS NULL, 0, sign) AS balls_with_runs",
        "if(extra_runs IS NULL, 0, sign) AS balls_with_extras",
    )
    add_to_totals(warehouse, BOWLING.name, ["player_name"], deltas_df)


def _update_yearly_runs(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply signed changes to each team's yearly totals.

    Intermediate per-match totals detect when a team first appears in a match or a correction removes it.
    """
    team_match_keys = ["match_id", "team_name"]
    team_year_keys = ["team_name", "match_year"]
    match_ids_df = changes.selectExpr("match_id AS id").distinct()
    match_years_df = get_match_dates(
        filter_by_keys(warehouse.read(tables.MATCHES_CLEAN), match_ids_df, ["id"])
    ).drop("match_date")
    deltas_df = changes.filter(known("batting_team")).selectExpr(
        "match_id",
        "batting_team AS team_name",
        "sign AS balls",
        "sign * total_runs AS runs",
    )

    def apply_deltas(existing_df: DataFrame) -> DataFrame:
        totals_df = aggregate_by(
            existing_df.drop("match_year").union(deltas_df),
            team_match_keys,
            balls="sum(balls)",
            runs=total("runs"),
        )
        return totals_df.filter("balls > 0").join(match_years_df, "match_id", "left")

    warehouse.declare(_TEAM_MATCH_RUNS, apply_deltas(deltas_df))
    merge_result = merge_rows(
        warehouse,
        _TEAM_MATCH_RUNS,
        deltas_df.select(*team_match_keys).distinct(),
        team_match_keys,
        apply_deltas,
    )
    yearly_deltas_df = merge_result.difference(
        lambda df: df.selectExpr(*team_year_keys, "1L AS matches", "balls", "runs"),
        team_year_keys,
    )
    add_to_totals(warehouse, YEARLY_RUNS.name, team_year_keys, yearly_deltas_df)


def _update_scoring_windows(warehouse: Warehouse, changes: DataFrame) -> None:
    windowed_df = with_columns(
        changes.filter(known("batting_team")),
        span=f"window(bowled_at, '{WINDOW_DURATION}', '{SLIDE_DURATION}')",
    )
    deltas_df = windowed_df.selectExpr(
        "span.start AS window_start",
        "span.end AS window_end",
        "batting_team",
        "sign AS balls",
        "sign * total_runs AS runs",
        "sign * is_wicket AS wickets",
        f"if({BOUNDARY}, sign, 0) AS boundaries",
    )
    add_to_totals(
        warehouse,
        SCORING_WINDOWS.name,
        ["window_start", "window_end", "batting_team"],
        deltas_df,
    )


SCORES = LiveTable(
    "live.scores",
    ("total_runs", "is_wicket", "extras_type", "batter", "bowler"),
    _update_scores,
)
BOWLING = LiveTable(
    "live.bowling", ("bowler", "total_runs", "extra_runs", "is_wicket"), _update_bowling
)
YEARLY_RUNS = LiveTable(
    "live.team_year_runs", ("batting_team", "total_runs"), _update_yearly_runs
)
SCORING_WINDOWS = LiveTable(
    "live.scoring_spans",
    ("bowled_at", "batting_team", "batsman_runs", "total_runs", "is_wicket"),
    _update_scoring_windows,
)


def live_scores(warehouse: Warehouse) -> DataFrame:
    """Return the score and latest ball of each innings as of the last micro-batch."""
    return warehouse.read(SCORES.name).selectExpr(
        *INNINGS_KEYS,
        "runs",
        "wickets",
        "legal_balls",
        "latest.over_no AS last_over",
        "latest.ball AS last_ball",
        "latest.batter AS last_batter",
        "latest.bowler AS last_bowler",
        "updated_at",
    )


def live_bowling_mart(warehouse: Warehouse, player_names_df: DataFrame) -> DataFrame:
    """Build the bowling mart from the stored live bowling totals."""
    qualified_df = warehouse.read(BOWLING.name).filter(
        f"balls_bowled >= {MIN_BALLS_BOWLED}"
    )
    conceded_df = with_columns(
        qualified_df,
        runs_conceded="if(balls_with_runs > 0 AND balls_with_extras > 0, runs - extras, NULL)",
    )
    named_df = with_display_name(conceded_df, player_names_df, "bowler_name")
    return named_df.selectExpr("player_name", "bowler_name", *BOWLING_METRICS)


def scoring_spans(warehouse: Warehouse) -> DataFrame:
    """Return each team's scoring totals in sliding event-time windows over `bowled_at`."""
    measures = ("balls", "runs", "wickets", "boundaries")
    return warehouse.read(SCORING_WINDOWS.name).select(
        "batting_team", "window_start", "window_end", *measures
    )
