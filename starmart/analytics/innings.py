"""Innings reports: totals, over-by-over progression and partnerships.

Balls are aggregated by over or partnership before window functions are applied, so window partitions
stay small even when the data is skewed on match ID.
"""

from pyspark.sql import DataFrame

from starmart.functions.cricket import (
    BALL_ORDER,
    BALLS_PER_OVER,
    BOUNDARY,
    LEGAL_BALL,
    PHASE,
    REGULAR_PLAY,
)
from starmart.functions.measures import rate, total
from starmart.functions.text import known
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    skew_join,
    mode_expr,
    filter_not_null,
)
from starmart.schema import INNINGS_KEYS, OVER, POSITION_KEYS
from starmart.silver.matches import get_match_dates

SCORE_AGGREGATES = {
    "runs": total("total_runs"),
    "wickets": "sum(is_wicket)",
    "legal_balls": f"count_if({LEGAL_BALL})",
}

_RUN_RATE = rate("runs", "legal_balls", per=BALLS_PER_OVER)
_INNINGS_WINDOW = "PARTITION BY match_id, inning"


def innings_totals(balls: DataFrame) -> DataFrame:
    """Compute the totals for each innings, attributed to its most frequent `batting_team` value."""
    team_totals = aggregate_by(
        filter_not_null(balls, INNINGS_KEYS),
        [*INNINGS_KEYS, "batting_team"],
        logged="count(*)",
        extras=total("extra_runs"),
        **SCORE_AGGREGATES,
    )
    totals = aggregate_by(
        team_totals,
        INNINGS_KEYS,
        batting_team=mode_expr("batting_team", "logged", where=known("batting_team")),
        **{
            name: f"sum({name})"
            for name in ("runs", "extras", "wickets", "legal_balls")
        },
    )
    overs_expr = (
        f"concat(legal_balls DIV {BALLS_PER_OVER}, '.', legal_balls % {BALLS_PER_OVER})"
    )
    return with_columns(totals, overs=overs_expr, run_rate=_RUN_RATE)


def over_progression(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the cumulative score after each over and, for a chase with a known target, the runs still needed."""
    over_totals = aggregate_by(
        filter_not_null(balls, OVER),
        OVER,
        **{f"over_{name}": expr for name, expr in SCORE_AGGREGATES.items()},
    )
    targets = matches.filter("target_runs > 0").selectExpr(
        "id AS match_id", "target_runs"
    )
    cumulative_exprs = {
        name: f"sum(over_{name}) OVER ({_INNINGS_WINDOW} ORDER BY over_no)"
        for name in SCORE_AGGREGATES
    }
    return with_columns(
        over_totals.join(targets, "match_id", "left"), **cumulative_exprs
    ).selectExpr(
        *OVER,
        "over_runs",
        "over_wickets",
        *SCORE_AGGREGATES,
        f"{_RUN_RATE} AS run_rate",
        "if(inning = 2 AND target_runs IS NOT NULL, greatest(target_runs - runs, 0), NULL) AS runs_needed",
    )


def with_wicket_number(balls: DataFrame) -> DataFrame:
    """Drop balls with null position keys and add `wicket_no`: 1 plus the number of earlier positions with a wicket.

    Each over's wickets are packed into a 64-bit mask, so the window runs on overs rather than balls.
    Each ball is joined to its mask, and the set bits at or after its position are subtracted from the
    running total. Ball numbers above 63 use additional masks.

    Both sides of the join grow with the input, so a sort-merge join is forced. Without the hint, Spark
    underestimates their size from the highly compressed files and collects millions of rows on the
    driver for a broadcast join.
    """
    indexed_balls = with_columns(
        filter_not_null(balls, POSITION_KEYS),
        word=f"shiftright({BALL_ORDER}, 6)",
        bit="ball & 63",
    )
    join_keys = [*INNINGS_KEYS, "word"]
    wicket_masks = aggregate_by(
        indexed_balls, join_keys, falls="bit_or(shiftleft(bigint(is_wicket), bit))"
    )
    running_totals = with_columns(
        wicket_masks,
        fallen=f"sum(bit_count(falls)) OVER ({_INNINGS_WINDOW} ORDER BY word)",
    )
    wicket_no_expr = (
        "int(1 + fallen - bit_count(shiftrightunsigned(falls, bit))) AS wicket_no"
    )
    return skew_join(indexed_balls, running_totals.hint("merge"), join_keys).selectExpr(
        *balls.columns, wicket_no_expr
    )


def batting_partnerships(balls: DataFrame) -> DataFrame:
    """Aggregate the partnership for each wicket, attributed to the most frequent pair of batters in its rows."""
    is_valid_pair = f"{known('batter', 'non_striker')} AND batter <> non_striker"
    pair_totals = aggregate_by(
        with_wicket_number(balls),
        [
            *INNINGS_KEYS,
            "wicket_no",
            f"if({is_valid_pair}, least(batter, non_striker), NULL) AS player_a",
            f"if({is_valid_pair}, greatest(batter, non_striker), NULL) AS player_b",
        ],
        balls="count(*)",
        runs=total("total_runs"),
        broken="bool_or(is_wicket = 1)",
    )
    partnerships = aggregate_by(
        pair_totals,
        [*INNINGS_KEYS, "wicket_no"],
        pair=mode_expr(
            "struct(player_a, player_b)", "balls", where="player_a IS NOT NULL"
        ),
        balls="sum(balls)",
        runs="sum(runs)",
        broken="bool_or(broken)",
    )
    score_expr = (
        f"sum(runs) OVER ({_INNINGS_WINDOW} ORDER BY wicket_no) AS score_at_end"
    )
    return partnerships.selectExpr(
        *INNINGS_KEYS, "wicket_no", "pair.*", "balls", "runs", score_expr, "broken"
    )


def scoring_cube(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Build a scoring cube over year, batting team and phase. Null marks a rolled-up dimension.

    Balls are pre-aggregated to the cube's finest grain before expanding into the eight grouping sets.
    """
    metrics = {
        "balls": "count(*)",
        "runs": total("total_runs"),
        "wickets": "sum(is_wicket)",
        "boundaries": f"count_if({BOUNDARY})",
    }
    dimensions = ["match_year", "batting_team", "phase"]
    sum_exprs = {name: f"sum({name})" for name in metrics}
    valid_balls = balls.filter(f"{REGULAR_PLAY} AND {known('batting_team')}")
    match_totals = aggregate_by(
        valid_balls, ["match_id", "batting_team", f"{PHASE} AS phase"], **metrics
    )
    base_totals = aggregate_by(
        match_totals.join(get_match_dates(matches), "match_id"), dimensions, **sum_exprs
    )
    cube = base_totals.cube(*dimensions).sum(*metrics).toDF(*dimensions, *metrics)
    return with_columns(cube, run_rate=rate("runs", "balls", per=BALLS_PER_OVER))
