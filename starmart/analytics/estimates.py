"""Sketches and other bounded-size aggregates for large volumes of ball-by-ball data."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.functions.text import known
from starmart.operators.relational import aggregate_by
from starmart.schema import INNINGS_KEYS
from starmart.silver.matches import get_match_dates
from starmart.storage.warehouse import Warehouse

PLAYER_SKETCHES = "gold.player_sketches"

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
_HLL_LG_CONFIG_K = 14
_SKETCH_COLUMNS = {
    "batters": "batter",
    "bowlers": "bowler",
    "pairings": "batter, bowler",
}

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Limits the relative rank error of each quantile to 1/1000.
_QUANTILE_ACCURACY = 1000


def store_player_sketches(
    warehouse: Warehouse, balls: DataFrame, matches: DataFrame
) -> DataFrame:
    """Store yearly HyperLogLog sketches of batters, bowlers and batter-bowler pairs.

    Names are hashed first because sketches ignore empty strings, which are valid names here.
    """
    pair_counts = aggregate_by(
        balls.filter(known("batter", "bowler")),
        ["match_id", "batter", "bowler"],
        balls="count(*)",
    )
    with_dates = pair_counts.join(get_match_dates(matches), "match_id")
    sketch_exprs = {
        name: f"hll_sketch_agg(xxhash64({columns}), {_HLL_LG_CONFIG_K})"
        for name, columns in _SKETCH_COLUMNS.items()
    }
    return warehouse.replace(
        PLAYER_SKETCHES,
        aggregate_by(with_dates, ["match_year"], balls="sum(balls)", **sketch_exprs),
    )


def estimate_distinct_players(
    sketches: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Estimate distinct counts from stored sketches for each selected year, plus a rollup row with a null year."""
    selected_sketches = (
        sketches if years is None else sketches.filter(F.col("match_year").isin(*years))
    )
    estimate_exprs = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    )
    return selected_sketches.rollup("match_year").agg(
        F.sum("balls").alias("balls"), *estimate_exprs
    )


def innings_quantiles(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute approximate quantiles of first- and second-innings scores per year, avoiding a full sort."""
    scores = aggregate_by(
        balls.filter("inning IN (1, 2)"), INNINGS_KEYS, score=total("total_runs")
    )
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    yearly_quantiles = aggregate_by(
        scores.join(get_match_dates(matches), "match_id"),
        ["match_year", "inning"],
        innings="count(*)",
        scores=f"percentile_approx(score, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    quantile_exprs = (
        f"scores[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    )
    return yearly_quantiles.selectExpr(
        "match_year", "inning", "innings", *quantile_exprs
    )


def busiest_batters(balls: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the batters who faced at least `1 / share_denominator` of all balls.

    The counts are exact. Partial aggregation shuffles one counter per batter and task in a single scan,
    which is cheaper than a frequent-items sketch followed by a second scan to compute the counts.
    """
    counts = aggregate_by(
        balls.filter(known("batter")), ["batter"], estimated_balls="count(*)"
    )
    with_total = counts.withColumn(
        "total_balls", counts.select(F.sum("estimated_balls")).scalar()
    )
    return with_total.filter(f"estimated_balls * {share_denominator} >= total_balls")
