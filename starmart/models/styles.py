"""Cluster batters into scoring styles by their shares of dot balls, running shots and boundaries."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from starmart.functions.text import known
from starmart.operators.relational import with_columns, aggregate_by
from starmart.storage.scratch import stage

NUM_STYLES = 4
MIN_BALLS = 60

# Feature name -> (predicate for the ball outcome, typical runs for that outcome).
_OUTCOMES = {
    "dot_share": ("batsman_runs = 0", 0),
    "running_share": ("batsman_runs BETWEEN 1 AND 3", 1),
    "four_share": ("batsman_runs = 4", 4),
    "six_share": ("batsman_runs = 6", 6),
}


def cluster_batter_styles(
    balls: DataFrame, num_styles: int = NUM_STYLES, min_balls: int = MIN_BALLS
) -> DataFrame:
    """Return each qualifying batter's outcome shares and k-means `style`, numbered by ascending scoring rate."""
    share_aggs = {
        name: f"count_if({condition}) / count(*)"
        for name, (condition, _) in _OUTCOMES.items()
    }
    valid_balls = balls.filter(f"batsman_runs IS NOT NULL AND {known('batter')}")
    profiles = aggregate_by(
        valid_balls, ["batter"], balls="count(*)", **share_aggs
    ).filter(f"balls >= {min_balls}")
    # Sort so that the seeded k-means initialisation does not depend on input row order.
    batters = stage(profiles.orderBy("batter"))
    if batters.isEmpty():
        return with_columns(batters, style="0")

    features = VectorAssembler(
        inputCols=list(share_aggs), outputCol="features"
    ).transform(batters)
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_styles, seed=1, maxIter=50, solver="row").fit(features)
    scoring_rates = [
        centroid @ [runs for _, runs in _OUTCOMES.values()]
        for centroid in model.clusterCenters()
    ]
    sorted_cluster_ids = ", ".join(
        map(str, sorted(range(len(scoring_rates)), key=scoring_rates.__getitem__))
    )
    style_expr = (
        f"int(array_position(array({sorted_cluster_ids}), prediction)) - 1 AS style"
    )
    return model.transform(features).selectExpr(*batters.columns, style_expr)
