"""Reporting jobs. Each cleans the staging tables on read and scans only the columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import batting, bowling, estimates, grounds, innings, teams
from starmart.inputs import Inputs
from starmart.storage.warehouse import Warehouse


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runs, extras, wickets, overs and run rate for each innings."""
    return innings.innings_totals(Inputs(spark, data_dir).balls())


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative innings score after each over and the runs still needed in a chase."""
    inputs = Inputs(spark, data_dir)
    return innings.over_progression(inputs.balls(), inputs.matches())


def batting_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partnerships in each innings, with both batters and the team score when each ended."""
    return innings.batting_partnerships(Inputs(spark, data_dir).balls())


def scoring_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scoring cube over year, team and phase for dashboard drill-downs."""
    inputs = Inputs(spark, data_dir)
    return innings.scoring_cube(inputs.balls(), inputs.matches())


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard for each innings: batting order, runs, balls, boundaries and dismissals."""
    return batting.batting_scorecards(Inputs(spark, data_dir).balls())


def batting_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's average, highest score, fifties, hundreds and ducks."""
    return batting.batting_averages(Inputs(spark, data_dir).balls())


def batter_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative career runs and rolling five-match form for each batter and match."""
    inputs = Inputs(spark, data_dir)
    return batting.batter_recent_form(inputs.balls(), inputs.matches())


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each batter-bowler pair, along with the batter's overall strike rate."""
    return batting.batter_bowler_matchups(Inputs(spark, data_dir).balls())


def fastest_fifties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's ten fastest fifties by balls faced."""
    inputs = Inputs(spark, data_dir)
    return batting.fastest_fifties(inputs.balls(), inputs.matches())


def bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balls, extras, runs, wickets, maidens and economy per bowler and innings."""
    return bowling.bowling_figures(Inputs(spark, data_dir).balls())


def bowling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bowler's conventional average, strike rate, economy, best figures and five-wicket hauls."""
    return bowling.bowling_averages(Inputs(spark, data_dir).balls())


def season_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league table for each season, with points and net run rate."""
    inputs = Inputs(spark, data_dir)
    return teams.season_points_table(inputs.matches(), inputs.balls())


def toss_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the toss winner's win rate by year and decision to bat or field."""
    return teams.toss_advantage(Inputs(spark, data_dir).matches())


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win counts and the latest match for each pair of teams that have played each other."""
    return teams.team_head_to_head(Inputs(spark, data_dir).matches())


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest and current winning streaks."""
    return teams.team_win_streaks(Inputs(spark, data_dir).matches())


def venue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate first-innings scores, successful chases and toss outcomes by venue."""
    inputs = Inputs(spark, data_dir)
    return grounds.venue_profile(inputs.matches(), inputs.balls(inning=1))


def umpire_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count, venue count and most frequent colleague per umpire and year."""
    return grounds.umpire_assignments(Inputs(spark, data_dir).matches())


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store yearly sketches and use them to estimate distinct batters, bowlers and batter-bowler pairs."""
    inputs = Inputs(spark, data_dir)
    sketches = estimates.store_player_sketches(
        Warehouse.temporary(spark), inputs.balls(), inputs.matches()
    )
    return estimates.estimate_distinct_players(sketches)


def approx_innings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of each year's first- and second-innings scores."""
    inputs = Inputs(spark, data_dir)
    return estimates.innings_quantiles(inputs.balls(), inputs.matches())


def approx_busiest_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batters who faced at least 1/1000 of all balls."""
    return estimates.busiest_batters(Inputs(spark, data_dir).balls())
