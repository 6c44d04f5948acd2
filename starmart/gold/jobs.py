"""Reporting jobs. The mart jobs write the star schema, publish the views and return one of them."""

from pyspark.sql import DataFrame, SparkSession

from starmart import tables
from starmart.gold import boards
from starmart.gold.marts import publish_marts
from starmart.inputs import Inputs
from starmart.silver.star import store_star_schema
from starmart.storage.warehouse import Warehouse


def gold_batting_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the career batting view: balls, runs, strike rate, fours and sixes per batter."""
    inputs = Inputs(spark, data_dir)
    return _build_and_read_view(inputs, tables.BATTING_MART, inputs.player_names())


def gold_bowling_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the career bowling view: runs conceded, wickets and economy for bowlers with at least one over."""
    inputs = Inputs(spark, data_dir)
    return _build_and_read_view(inputs, tables.BOWLING_MART, inputs.player_names())


def gold_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standings view: matches, wins, toss wins and runs per team and calendar year."""
    return _build_and_read_view(
        Inputs(spark, data_dir), tables.STANDINGS_MART, player_names=None
    )


def career_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten for runs, wickets and team wins."""
    inputs = Inputs(spark, data_dir)
    return boards.career_leaderboards(
        inputs.balls(), inputs.matches(), inputs.player_names()
    )


def season_batting_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten batters by runs, with strike rate and boundaries."""
    inputs = Inputs(spark, data_dir)
    return boards.season_batting_leaderboard(
        inputs.balls(), inputs.matches(), inputs.player_names()
    )


def season_bowling_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten bowlers by wickets, breaking ties by economy rate."""
    inputs = Inputs(spark, data_dir)
    return boards.season_bowling_leaderboard(
        inputs.balls(), inputs.matches(), inputs.player_names()
    )


def award_winner_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player-of-the-match award counts, showing which winners lack a curated full name."""
    inputs = Inputs(spark, data_dir)
    return boards.award_winner_roll(inputs.matches(), inputs.player_names())


def batting_mart_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career batting metrics grouped by case-insensitive player name."""
    return boards.batting_mart_case_insensitive(Inputs(spark, data_dir).balls())


def fielding_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career catches, stumpings and run-outs per fielder."""
    inputs = Inputs(spark, data_dir)
    return boards.fielding_mart(inputs.balls(is_wicket=1), inputs.player_names())


def _build_and_read_view(
    inputs: Inputs, view_name: str, player_names: DataFrame | None
) -> DataFrame:
    warehouse = Warehouse.temporary(inputs.spark)
    store_star_schema(
        warehouse, inputs.raw_matches(), inputs.raw_deliveries(), player_names
    )
    publish_marts(warehouse)
    return warehouse.published(view_name)
