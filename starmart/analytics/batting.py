"""Standard batting statistics: scorecards, averages, recent form, matchups and records."""

from pyspark.sql import DataFrame

from starmart.functions.cricket import BALL_ORDER, BOUNDARY, BOWLER_WICKET, FACED_BALL
from starmart.functions.measures import rate, total
from starmart.functions.text import known
from starmart.operators.ordered import OrderedScan, scan_in_order
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    skew_join,
    top_n_per_group,
    filter_not_null,
)
from starmart.schema import INNINGS_KEYS, POSITION_KEYS
from starmart.silver.matches import get_match_dates

RECENT_FORM_MATCHES = 5
FIFTY = 50

# Indexes of the player roles in the arrays passed to posexplode below.
_STRIKER, _DISMISSED = 0, 2


def batting_scorecards(balls: DataFrame) -> DataFrame:
    """Return one scorecard row per batter and innings, with dismissal details and batting order by first appearance."""
    metrics = {
        "runs": total("batsman_runs"),
        "balls": f"count_if({FACED_BALL})",
        "fours": "count_if(batsman_runs = 4)",
        "sixes": "count_if(batsman_runs = 6)",
    }
    dismissal_exprs = [
        f"if(is_wicket = 1, {name}, NULL) AS {name}"
        for name in ("player_dismissed", "dismissal_kind", "bowler")
    ]
    pair_totals = aggregate_by(
        filter_not_null(balls, POSITION_KEYS),
        [*INNINGS_KEYS, "batter", "non_striker", *dismissal_exprs],
        since=f"min({BALL_ORDER})",
        **metrics,
    )
    player_roles = pair_totals.selectExpr(
        "*",
        "posexplode(array(batter, non_striker, player_dismissed)) AS (role, player_name)",
    )
    scorecards = aggregate_by(
        player_roles.filter(known("player_name")),
        [*INNINGS_KEYS, "player_name"],
        came_in=f"min(struct(since, role)) FILTER (WHERE role <> {_DISMISSED})",
        dismissal=f"min(struct(since, dismissal_kind, bowler)) FILTER (WHERE role = {_DISMISSED})",
        **{name: f"sum(if(role = {_STRIKER}, {name}, 0))" for name in metrics},
    )
    batting_order_scan = OrderedScan(
        INNINGS_KEYS, ["came_in", "player_name"], totals={"batting_order": "1"}
    )
    return scan_in_order(
        scorecards.filter("came_in IS NOT NULL"), batting_order_scan
    ).selectExpr(
        *INNINGS_KEYS,
        "player_name",
        "int(batting_order) AS batting_order",
        *metrics,
        "dismissal IS NOT NULL AS is_out",
        "dismissal.dismissal_kind",
        "dismissal.bowler",
    )


def batting_averages(balls: DataFrame) -> DataFrame:
    """Compute career batting statistics. Appearing only as non-striker counts as an innings; retired hurt is not out."""
    dismissed_expr = "if(is_wicket = 1 AND NOT dismissal_kind <=> 'retired hurt', player_dismissed, NULL)"
    player_roles = filter_not_null(balls, INNINGS_KEYS).selectExpr(
        *INNINGS_KEYS,
        "batsman_runs",
        f"posexplode(array(batter, non_striker, {dismissed_expr})) AS (role, player_name)",
    )
    innings_scores = aggregate_by(
        player_roles.filter(known("player_name")),
        [*INNINGS_KEYS, "player_name"],
        batted=f"bool_or(role <> {_DISMISSED})",
        is_out=f"bool_or(role = {_DISMISSED})",
        score=total(f"if(role = {_STRIKER}, batsman_runs, 0)"),
    )
    return aggregate_by(
        innings_scores.filter("batted"),
        ["player_name"],
        innings="count(*)",
        outs="count_if(is_out)",
        runs="sum(score)",
        average=rate("sum(score)", "count_if(is_out)"),
        highest_score="max(score)",
        fifties="count_if(score BETWEEN 50 AND 99)",
        hundreds="count_if(score >= 100)",
        ducks="count_if(is_out AND score = 0)",
    )


def batter_recent_form(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute cumulative career runs and rolling five-match form for each batter and match."""
    match_totals = aggregate_by(
        balls.filter(known("batter")),
        ["batter", "match_id"],
        balls="count(*)",
        runs=total("batsman_runs"),
    )
    rolling_window = f"{{window}} ROWS {RECENT_FORM_MATCHES - 1} PRECEDING"
    career_scan = OrderedScan(
        keys=["batter"],
        order=["match_date", "match_id"],
        totals={"career_runs": "runs"},
        trailing={
            "form_runs": f"sum(runs) OVER ({rolling_window})",
            "form_strike_rate": rate(
                f"sum(runs) OVER ({rolling_window})",
                f"sum(balls) OVER ({rolling_window})",
                per=100,
            ),
            "days_since_last": "datediff(match_date, lag(match_date) OVER ({window}))",
        },
        lookback=RECENT_FORM_MATCHES - 1,
    )
    with_dates = match_totals.join(get_match_dates(matches), "match_id")
    return scan_in_order(
        with_dates.select("batter", "match_id", "match_date", "balls", "runs"),
        career_scan,
    )


def batter_bowler_matchups(balls: DataFrame) -> DataFrame:
    """Compute statistics for each batter-bowler pair, along with the batter's overall strike rate."""
    valid_balls = balls.filter(known("batter", "bowler"))
    strike_rate_expr = rate(total("batsman_runs"), "count(*)", per=100)
    matchups = aggregate_by(
        valid_balls,
        ["batter", "bowler"],
        balls="count(*)",
        runs=total("batsman_runs"),
        dots="count_if(batsman_runs = 0)",
        boundaries=f"count_if({BOUNDARY})",
        dismissals=f"count_if(player_dismissed = batter AND {BOWLER_WICKET})",
        strike_rate=strike_rate_expr,
    )
    overall_rates = aggregate_by(
        valid_balls, ["batter"], overall_strike_rate=strike_rate_expr
    )
    return skew_join(matchups, overall_rates, ["batter"])


def fastest_fifties(balls: DataFrame, matches: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each year's fastest fifties by balls faced. Running totals cover only batter innings that could reach fifty."""
    batter_keys = [*INNINGS_KEYS, "batter"]
    valid_balls = filter_not_null(balls, POSITION_KEYS).filter(known("batter"))
    candidates = aggregate_by(
        valid_balls, batter_keys, best_case="sum(greatest(batsman_runs, 0))"
    ).filter(f"best_case >= {FIFTY}")
    position_totals = aggregate_by(
        skew_join(valid_balls, candidates, batter_keys, "left_semi"),
        [*batter_keys, "over_no", "ball"],
        runs=total("batsman_runs"),
        balls=f"count_if({FACED_BALL})",
    )
    window = f"PARTITION BY {', '.join(batter_keys)} ORDER BY over_no, ball"
    running_totals = with_columns(
        position_totals,
        runs=f"sum(runs) OVER ({window})",
        balls=f"sum(balls) OVER ({window})",
    )
    fifties = aggregate_by(
        running_totals.filter(f"runs >= {FIFTY}"),
        batter_keys,
        balls_taken="min(balls)",
        reached_in_over="min(over_no)",
    )
    with_dates = fifties.join(get_match_dates(matches), "match_id")
    return top_n_per_group(
        with_dates, ["match_year"], ["balls_taken", "match_date", *batter_keys], top_n
    ).select(
        "match_year",
        "place",
        "batter",
        *INNINGS_KEYS,
        "match_date",
        "balls_taken",
        "reached_in_over",
    )
