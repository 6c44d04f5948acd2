"""Estimate the batting team's win probability from the match state.

A state consists of `scored`, `lost` (wickets), `balls_left` and, in a chase, `target_runs`. Remaining runs
are approximately normal with a variance that grows with the balls left, so the features are the terms of
a z-score: runs scored, required or expected, each divided by the square root of the balls remaining.
"""

from pyspark.sql import DataFrame

from starmart.functions.cricket import (
    BALLS_PER_OVER,
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
)
from starmart.functions.measures import clamp, total
from starmart.models.fitting import Regression
from starmart.models.overs import compute_over_totals
from starmart.operators.constraints import collect_metrics
from starmart.operators.relational import with_columns
from starmart.storage.warehouse import Warehouse

BALLS_PER_INNINGS = OVERS_PER_INNINGS * BALLS_PER_OVER
# A target above six runs per ball indicates an invalid match record.
IS_TARGET_REACHABLE = f"target_runs <= {6 * BALLS_PER_INNINGS}"
_WICKETS_LOST_FRACTION = (
    f"{clamp('lost', 0, WICKETS_PER_INNINGS)} / {WICKETS_PER_INNINGS}"
)


def _build_z_score_features(runs: str, remaining_balls: str) -> dict[str, str]:
    scale = f"sqrt({remaining_balls})"
    return {
        "runs": f"greatest({runs}, 0) / {scale}",
        "balls": f"balls_left / {scale}",
        "balls_by_wickets": f"balls_left * {_WICKETS_LOST_FRACTION} / {scale}",
        "balls_by_late_wickets": f"balls_left * pow({_WICKETS_LOST_FRACTION}, 3) / {scale}",
    }


FIRST_INNINGS_MODEL = Regression(
    "models.first_innings_win",
    _build_z_score_features("scored", f"balls_left + {BALLS_PER_INNINGS}"),
    logistic=True,
)
CHASE_MODEL = Regression(
    "models.chase_win",
    {
        **_build_z_score_features("target_runs - scored", "balls_left + 3"),
        "pitch": f"target_runs * sqrt(balls_left) / {BALLS_PER_INNINGS}",
        "won": "int(scored >= target_runs)",
        "beaten": f"int(scored < target_runs AND (balls_left = 0 OR lost >= {WICKETS_PER_INNINGS}))",
    },
    logistic=True,
)


def get_chase_targets(matches: DataFrame) -> DataFrame:
    """Return matches that have a target, with their ball limit (`chase_balls`). `chase_won` is null if no team won."""
    ball_limit = f"int(target_overs) * {BALLS_PER_OVER} + int((target_overs - int(target_overs)) * 10)"
    return matches.filter("target_runs > 0").selectExpr(
        "id AS match_id",
        "match_date",
        "target_runs",
        f"if(target_overs > 0, least({ball_limit}, {BALLS_PER_INNINGS}), {BALLS_PER_INNINGS}) AS chase_balls",
        "CASE result WHEN 'wickets' THEN true WHEN 'runs' THEN false END AS chase_won",
    )


def get_completed_chases(matches: DataFrame) -> DataFrame:
    """Return matches with a known target that were won by runs or wickets."""
    return get_chase_targets(matches).filter("chase_won IS NOT NULL")


def fit_win_model(
    warehouse: Warehouse, model: Regression, states: DataFrame, label: str
) -> None:
    """Fit a model on states with a reachable target. Save invalid record counts in the note `faults in <table>`."""
    metrics = {
        "faulty_balls": total("faulty_balls"),
        "unreachable_states": f"count_if(NOT {IS_TARGET_REACHABLE})",
    }
    with warehouse.atomic() as txn:
        txn.set_note(f"faults in {model.table}", collect_metrics(states, metrics))
        model.fit(txn, states.filter(IS_TARGET_REACHABLE), label)


def balls_left(balls_bowled: str) -> str:
    """Return a SQL expression for the legal balls remaining in the innings after `balls_bowled`."""
    return clamp(
        f"if(inning = 2, chase_balls, {BALLS_PER_INNINGS}) - ({balls_bowled})",
        0,
        BALLS_PER_INNINGS,
    )


def build_over_states(balls: DataFrame, chases: DataFrame) -> DataFrame:
    """Build the state after each over of the given matches. `runs` and `wickets` are raw running totals."""
    window = "OVER (PARTITION BY match_id, inning ORDER BY over_no)"
    return with_columns(
        compute_over_totals(balls).join(chases, "match_id"),
        runs=f"sum(runs) {window}",
        wickets=f"sum(wickets) {window}",
        scored=f"sum(fair_runs) {window}",
        lost=f"sum(fair_wickets) {window}",
        balls_left=balls_left(f"(over_no + 1L) * {BALLS_PER_OVER}"),
    ).drop("copies", "fair_wickets")


def score_chases(warehouse: Warehouse, states: DataFrame) -> DataFrame:
    """Predict `win_probability` for second-innings states with the saved chase model."""
    return states.selectExpr(
        "match_id",
        "over_no",
        "target_runs - runs AS runs_needed",
        "wickets",
        "chase_won",
        f"{CHASE_MODEL.prediction(warehouse)} AS win_probability",
    )
