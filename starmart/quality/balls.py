"""Detect invalid rows in the clean ball logs, which the marts would otherwise aggregate as is."""

from pyspark.sql import DataFrame

from starmart.functions.cricket import RUNS_CONSISTENT
from starmart.functions.text import known
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    skew_join,
    filter_not_null,
)
from starmart.schema import DELIVERY_COLUMNS, OVER, POSITION_KEYS
from starmart.session import run_concurrently
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

VALID_BALLS = "silver.deliveries_sound"
QUARANTINED_BALLS = "quarantine.deliveries"

# Row-level consistency checks. Each predicate is true on a violation and never evaluates to null.
BALL_VIOLATION_RULES = {
    "no_position": " OR ".join(f"{column} IS NULL" for column in POSITION_KEYS),
    "no_name": f"NOT {known('batting_team', 'bowling_team', 'batter', 'bowler')}",
    "bad_runs": f"({RUNS_CONSISTENT}) IS NOT TRUE",
    "bad_extras": f"(coalesce(extra_runs, 0) > 0) <> {known('extras_type')}",
    "bad_wicket": f"(is_wicket = 1) <> {known('player_dismissed')}",
}

_BITS_PER_WORD = 64


def quarantine_invalid_balls(warehouse: Warehouse, balls: DataFrame) -> DataFrame:
    """Split the balls into valid and quarantine tables, and return the latter with its violation flags."""
    flagged = with_columns(balls, **BALL_VIOLATION_RULES)
    any_violation = " OR ".join(BALL_VIOLATION_RULES)
    with warehouse.atomic() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: txn.replace(
                VALID_BALLS,
                flagged.filter(f"NOT ({any_violation})").drop(*BALL_VIOLATION_RULES),
            ),
            lambda: txn.replace(QUARANTINED_BALLS, flagged.filter(any_violation)),
        )
    return warehouse.read(QUARANTINED_BALLS)


def over_sequence_audit(balls: DataFrame) -> DataFrame:
    """Return the overs with duplicate rows, conflicting rows for the same ball, or missing balls.

    The first pass reads only the position columns and builds a bitmask of each over's ball numbers.
    Full rows are compared only for the few overs that may contain a duplicate ball number.
    """
    positioned_balls = filter_not_null(balls, OVER).filter("ball >= 1")
    over_stats = aggregate_by(
        positioned_balls,
        OVER,
        row_count="count(*)",
        last_ball="max(ball)",
        marked=f"bit_count(bit_or(shiftleft(1L, ball % {_BITS_PER_WORD})))",
    )
    irregular_overs = stage(
        over_stats.filter("row_count > marked OR row_count < last_ball")
    )
    gap_only_overs = irregular_overs.filter("row_count = marked").selectExpr(
        *OVER,
        "row_count",
        "0L AS repeated_rows",
        "0L AS conflicting_balls",
        "last_ball - row_count AS missing_balls",
    )

    candidate_rows = skew_join(
        positioned_balls,
        irregular_overs.filter("row_count > marked").select(*OVER),
        OVER,
        "left_semi",
    )
    version_counts = aggregate_by(candidate_rows, DELIVERY_COLUMNS, copies="count(*)")
    position_counts = aggregate_by(
        version_counts, POSITION_KEYS, copies="sum(copies)", versions="count(*)"
    )
    audited_overs = aggregate_by(
        position_counts,
        OVER,
        row_count="sum(copies)",
        repeated_rows="sum(copies - versions)",
        conflicting_balls="count_if(versions > 1)",
        missing_balls="max(ball) - count(*)",
    )
    return gap_only_overs.unionByName(audited_overs).filter(
        "repeated_rows + conflicting_balls + missing_balls > 0"
    )
