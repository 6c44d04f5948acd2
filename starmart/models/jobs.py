"""Model jobs. Predictive jobs train on matches before the cutoff date and score matches on or after it."""

from pyspark.sql import DataFrame, SparkSession

from starmart.inputs import Inputs
from starmart.models import (
    expected_runs,
    forecast,
    impact,
    projection,
    ratings,
    styles,
    win_probability,
)
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

CUTOFF_DATE = "2023-01-01"

_TRAIN_FILTER = f"match_date < DATE '{CUTOFF_DATE}'"
_TEST_FILTER = f"match_date >= DATE '{CUTOFF_DATE}'"


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team from its results, adjusting for opponent strength."""
    return ratings.fit_team_strengths(Inputs(spark, data_dir).matches())


def opposition_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's and bowler's scoring rate, adjusted for opponent quality."""
    return ratings.opposition_adjusted_rates(Inputs(spark, data_dir).balls())


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chasing team's win probability after each over of the holdout matches."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    chases = win_probability.get_completed_chases(inputs.matches())
    states = stage(win_probability.build_over_states(inputs.balls(inning=2), chases))
    win_probability.fit_win_model(
        warehouse,
        win_probability.CHASE_MODEL,
        states.filter(_TRAIN_FILTER),
        "chase_won",
    )
    return win_probability.score_chases(warehouse, states.filter(_TEST_FILTER))


def first_innings_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the first-innings total from the first ten overs of each holdout match."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    scores = stage(
        projection.compute_halfway_scores(inputs.balls(inning=1), inputs.matches())
    )
    projection.fit_projection(warehouse, scores.filter(_TRAIN_FILTER))
    return projection.project_totals(warehouse, scores.filter(_TEST_FILTER))


def match_winner_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the win probability of `team1` in each holdout match, as of the toss."""
    warehouse = Warehouse.temporary(spark)
    fixtures = stage(forecast.build_fixtures(Inputs(spark, data_dir).matches()))
    forecast.fit_forecast(warehouse, fixtures.filter(_TRAIN_FILTER))
    return forecast.forecast_winners(warehouse, fixtures.filter(_TEST_FILTER))


def ball_expected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected and actual runs for each ball of the holdout matches."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    balls = expected_runs.filter_scorable_balls(inputs.balls())
    matches = stage(inputs.matches().select("id", "match_date", "venue", "city"))
    expected_runs.fit_expected_runs(warehouse, balls, matches.filter(_TRAIN_FILTER))
    return expected_runs.score_balls(warehouse, balls, matches.filter(_TEST_FILTER))


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters who have faced at least 60 balls into four scoring styles."""
    return styles.cluster_batter_styles(Inputs(spark, data_dir).balls())


def player_impact_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by win probability added across batting, bowling and fielding."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    balls = inputs.balls()
    matches = stage(inputs.matches())
    impact.fit_win_models(
        warehouse, balls, win_probability.get_completed_chases(matches)
    )
    return impact.compute_player_impact(
        balls, stage(impact.compute_ball_swings(warehouse, balls, matches))
    )
