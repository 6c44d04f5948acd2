"""Expected runs per ball: the global mean plus over, venue, batter and bowler effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.cricket import OVERS_PER_INNINGS
from starmart.functions.measures import clamp
from starmart.functions.text import known
from starmart.models.fitting import AdditiveEffects
from starmart.operators.relational import with_columns, aggregate_by, skew_join
from starmart.schema import POSITION_KEYS
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

_MEAN_TABLE = "models.runs_per_ball"
_DEFAULT_MEAN = 1.0
_MATCHUP_KEYS = ("match_id", "batter", "bowler")
_EFFECTS = AdditiveEffects(
    "models.runs_per_ball_by",
    {"stage": 200, "ground": 1000, "batter": 100, "bowler": 300},
)

# Super overs get their own `stage` level, after the 20 regular overs.
_STAGE = (
    f"if(inning > 2, {OVERS_PER_INNINGS}, {clamp('over_no', 0, OVERS_PER_INNINGS - 1)})"
)


def filter_scorable_balls(balls: DataFrame) -> DataFrame:
    """Filter to balls with valid runs and a known over, batter and bowler, and add the `stage` column."""
    valid_balls = balls.filter(
        f"batsman_runs BETWEEN 0 AND 6 AND over_no IS NOT NULL AND {known('batter', 'bowler')}"
    )
    return with_columns(valid_balls, stage=_STAGE)


def fit_expected_runs(
    warehouse: Warehouse, balls: DataFrame, matches: DataFrame
) -> None:
    """Fit and save the model on the scorable balls of the given matches, aggregating before any join."""
    totals = aggregate_by(
        balls, [*_MATCHUP_KEYS, "stage"], weight="count(*)", runs="sum(batsman_runs)"
    )
    train_df = stage(totals.join(_hash_venues(matches), "match_id").drop("match_id"))
    mean = train_df.selectExpr(
        f"coalesce(sum(runs) / sum(weight), {_DEFAULT_MEAN}D)"
    ).collect()[0][0]
    with warehouse.atomic() as txn:
        txn.set_note(_MEAN_TABLE, mean)
        _EFFECTS.fit(txn, with_columns(train_df, residual=f"runs - weight * {mean!r}D"))


def score_balls(
    warehouse: Warehouse, balls: DataFrame, matches: DataFrame
) -> DataFrame:
    """Predict `expected_runs` for the scorable balls of the given matches. Unseen players are treated as average.

    Effects are summed per (match, batter, bowler), so the ball-level data is shuffled at most once.
    The `stage` effects table has at most 21 rows and is broadcast.
    """
    matchups = (
        balls.select(*_MATCHUP_KEYS).distinct().join(_hash_venues(matches), "match_id")
    )
    baseline = with_columns(matchups, expected=f"{warehouse.note(_MEAN_TABLE)!r}D")
    adjusted = stage(
        _EFFECTS.added_to(
            warehouse, baseline, "expected", "ground", "batter", "bowler"
        ).drop("ground")
    )
    stage_effects = F.broadcast(_EFFECTS.levels(warehouse, "stage"))
    scored = skew_join(balls, adjusted, _MATCHUP_KEYS).join(
        stage_effects, "stage", "left"
    )
    expected_runs = f"{clamp('expected + coalesce(effect, 0)', 0, 6)} AS expected_runs"
    return scored.selectExpr(
        *POSITION_KEYS, "batter", "bowler", "batsman_runs", expected_runs
    )


def _hash_venues(matches: DataFrame) -> DataFrame:
    return matches.selectExpr("id AS match_id", "xxhash64(venue, city) AS ground")
