"""Project the first-innings total from the score at the halfway point."""

from pyspark.sql import DataFrame

from starmart.functions.cricket import WICKETS_PER_INNINGS
from starmart.functions.measures import total
from starmart.functions.text import known
from starmart.models.fitting import AdditiveEffects, Regression
from starmart.models.overs import compute_over_totals
from starmart.operators.constraints import collect_metrics
from starmart.operators.relational import with_columns, aggregate_by, mode_expr
from starmart.silver.matches import get_match_dates
from starmart.storage.warehouse import Warehouse

HALFWAY_OVER = 10

_WICKETS = f"least(early_wickets, {WICKETS_PER_INNINGS})"

_BASELINE_MODEL = Regression(
    "models.later_runs",
    {"runs": "early_runs", "wickets": _WICKETS, "collapse": f"pow({_WICKETS}, 2)"},
)
_TEAM_EFFECTS = AdditiveEffects(
    "models.later_runs_by", {"batting_side": 20, "bowling_side": 20}
)


def compute_halfway_scores(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per dated match with balls in both halves of its first innings.

    `batting_side` and `bowling_side` come from the most frequent team pair in the first half.
    """

    def filter_first_half(agg_expr: str) -> str:
        return f"{agg_expr} FILTER (WHERE over_no < {HALFWAY_OVER})"

    innings = aggregate_by(
        compute_over_totals(balls.filter("inning = 1")),
        ["match_id"],
        runs_at_ten=filter_first_half("sum(runs)"),
        wickets_at_ten=filter_first_half("sum(wickets)"),
        final_runs="sum(runs)",
        faulty_balls="sum(faulty_balls)",
        copies=filter_first_half("avg(copies)"),
        early_runs=filter_first_half("sum(fair_runs)"),
        early_wickets=filter_first_half("sum(fair_wickets)"),
        later_runs=f"sum(fair_runs) FILTER (WHERE over_no >= {HALFWAY_OVER})",
    ).filter("early_runs IS NOT NULL AND later_runs IS NOT NULL")
    early_balls = balls.filter(
        f"inning = 1 AND over_no < {HALFWAY_OVER} AND {known('batting_team', 'bowling_team')}"
    )
    pair_expr = (
        "struct(batting_team AS batting_side, bowling_team AS bowling_side) AS pair"
    )
    pair_counts = aggregate_by(early_balls, ["match_id", pair_expr], balls="count(*)")
    teams = aggregate_by(
        pair_counts, ["match_id"], pair=mode_expr("pair", "balls")
    ).select("match_id", "pair.*")
    return innings.join(get_match_dates(matches), "match_id").join(
        teams, "match_id", "left"
    )


def fit_projection(warehouse: Warehouse, scores: DataFrame) -> None:
    """Regress second-half runs on the first-half score, then fit team effects to the residuals.

    The number of balls with invalid runs is saved in the note `faults in models.later_runs`.
    """
    with warehouse.atomic() as txn:
        txn.set_note(
            f"faults in {_BASELINE_MODEL.table}",
            collect_metrics(scores, {"faulty_balls": total("faulty_balls")}),
        )
        _BASELINE_MODEL.fit(txn, scores, "later_runs")
        residual = f"later_runs - {_BASELINE_MODEL.prediction(txn)}"
        _TEAM_EFFECTS.fit(txn, with_columns(scores, weight="1", residual=residual))


def project_totals(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    """Predict `projected_runs` with the saved model, assuming the first half's duplication rate continues."""
    baseline = with_columns(scores, expected=_BASELINE_MODEL.prediction(warehouse))
    return _TEAM_EFFECTS.added_to(warehouse, baseline, "expected").selectExpr(
        "match_id",
        "runs_at_ten",
        "wickets_at_ten",
        "final_runs",
        "runs_at_ten + copies * greatest(expected, 0) AS projected_runs",
    )
