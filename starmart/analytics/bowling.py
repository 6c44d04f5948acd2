"""Standard bowling statistics. A bowler's figures include wides and no-balls but exclude byes and run-outs."""

from pyspark.sql import DataFrame

from starmart.functions.cricket import (
    BALLS_PER_OVER,
    BOWLER_RUNS_CONCEDED,
    BOWLER_WICKET,
    LEGAL_BALL,
)
from starmart.functions.measures import rate
from starmart.functions.text import known
from starmart.operators.relational import with_columns, aggregate_by, filter_not_null
from starmart.schema import INNINGS_KEYS, OVER


def bowling_figures(balls: DataFrame) -> DataFrame:
    """Compute bowling figures per bowler and innings. A maiden is a complete over with no runs charged to the bowler."""
    metrics = {
        "legal_balls": f"count_if({LEGAL_BALL})",
        "wides": "count_if(extras_type = 'wides')",
        "noballs": "count_if(extras_type = 'noballs')",
        "runs_conceded": f"sum({BOWLER_RUNS_CONCEDED})",
        "wickets": f"count_if({BOWLER_WICKET})",
    }
    over_figures = aggregate_by(
        filter_not_null(balls, INNINGS_KEYS).filter(known("bowler")),
        [*OVER, "bowler"],
        **metrics,
    )
    innings_figures = aggregate_by(
        over_figures,
        [*INNINGS_KEYS, "bowler"],
        **{name: f"sum({name})" for name in metrics},
        maidens=f"count_if(over_no IS NOT NULL AND legal_balls >= {BALLS_PER_OVER} AND runs_conceded = 0)",
    )
    return with_columns(
        innings_figures,
        economy=rate("runs_conceded", "legal_balls", per=BALLS_PER_OVER),
    )


def bowling_averages(balls: DataFrame) -> DataFrame:
    """Aggregate innings figures into career statistics, with best figures formatted as wickets/runs."""
    career_totals = aggregate_by(
        bowling_figures(balls),
        ["bowler"],
        innings="count(*)",
        **{
            name: f"sum({name})"
            for name in ("legal_balls", "maidens", "runs_conceded", "wickets")
        },
        five_wicket_hauls="count_if(wickets >= 5)",
        best="max(struct(wickets, -runs_conceded AS saved))",
    )
    return with_columns(
        career_totals,
        best_figures="concat(best.wickets, '/', -best.saved)",
        average=rate("runs_conceded", "wickets"),
        strike_rate=rate("legal_balls", "wickets"),
        economy=rate("runs_conceded", "legal_balls", per=BALLS_PER_OVER),
    ).drop("best")
