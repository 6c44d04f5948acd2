"""Incremental jobs. Each runs an initial load from the staged data, then applies later updates."""

from pyspark.sql import DataFrame, SparkSession

from starmart import tables
from starmart.functions.measures import total
from starmart.incremental import drops, history, marts, match_history, members
from starmart.inputs import Inputs
from starmart.operators.dimensions import get_max_key, store_dimension
from starmart.operators.relational import with_columns, aggregate_by, union_all
from starmart.session import run_concurrently
from starmart.silver import dimensions, star
from starmart.silver.deliveries import store_clean_deliveries
from starmart.silver.dimensions import MATCH_MEMBERS, PLAYERS
from starmart.silver.matches import store_clean_matches
from starmart.silver.variants import Variant
from starmart.storage.warehouse import Warehouse


def matches_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the match files into the clean matches table; `file_id` identifies each row's source file."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    updates, _ = run_concurrently(
        spark,
        lambda: drops.ingest_match_files(warehouse, inputs.match_files()),
        lambda: store_clean_matches(warehouse, inputs.raw_matches()),
    )
    drops.upsert_matches(warehouse, updates)
    return warehouse.read(tables.MATCHES_CLEAN)


def deliveries_replace_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery files into the clean deliveries table and return ball, run and wicket totals per match."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    updates, _ = run_concurrently(
        spark,
        lambda: drops.ingest_delivery_files(warehouse, inputs.delivery_files()),
        lambda: store_clean_deliveries(warehouse, inputs.raw_deliveries()),
    )
    drops.replace_match_deliveries(warehouse, updates)
    return aggregate_by(
        warehouse.read(tables.DELIVERIES_CLEAN),
        ["match_id", "file_id"],
        balls="count(*)",
        runs=total("total_runs"),
        wickets="sum(is_wicket)",
    )


def dimensions_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new teams, venues and umpires from the match files to the stored dimensions."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    updates, _ = run_concurrently(
        spark,
        lambda: drops.ingest_match_files(warehouse, inputs.match_files()),
        lambda: dimensions.store_dimensions(
            warehouse, inputs.matches(), dimensions=list(MATCH_MEMBERS)
        ),
    )
    previous_max_keys = {
        dimension: get_max_key(warehouse, dimension) for dimension in MATCH_MEMBERS
    }
    members.extend_match_dimensions(warehouse, updates)
    member_dfs = [
        with_columns(
            dimensions.list_members(warehouse, dimension),
            added=f"member_id > {max_key}",
        )
        for dimension, max_key in previous_max_keys.items()
    ]
    return union_all(member_dfs).drop("full_name")


def player_fullname_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the curated full names into a player dimension built from deliveries only."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    store_dimension(warehouse, PLAYERS, dimensions.extract_ball_players(inputs.balls()))
    return members.upsert_full_names(warehouse, inputs.player_names())


def award_key_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve award keys from the curated list, add missing players from deliveries, then backfill null keys."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    curated_variant = Variant("listed players only", award_winners=False)
    star.run_together(
        warehouse,
        star.build_match_stages(
            inputs.raw_matches(), inputs.player_names(), curated_variant
        ),
    )
    max_curated_key = get_max_key(warehouse, PLAYERS)
    dimensions.top_up_players(warehouse, inputs.balls())
    members.backfill_award_keys(warehouse)
    return members.award_key_status(warehouse, max_curated_key)


def batting_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the batting mart, then update it incrementally using only the matches in the delivery files."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    updates, _ = run_concurrently(
        spark,
        lambda: drops.ingest_delivery_files(warehouse, inputs.delivery_files()),
        lambda: marts.init_batting_mart(warehouse, inputs.balls()),
    )
    marts.update_batting_mart(warehouse, updates)
    return marts.read_batting_mart(warehouse, inputs.player_names())


def standings_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the standings, then update the teams and years affected by late-arriving or corrected files."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    match_updates, delivery_updates, _ = run_concurrently(
        spark,
        lambda: drops.ingest_match_files(warehouse, inputs.match_files()),
        lambda: drops.ingest_delivery_files(warehouse, inputs.delivery_files()),
        lambda: marts.init_standings(warehouse, inputs.matches(), inputs.balls()),
    )
    marts.update_standings(warehouse, match_updates, delivery_updates)
    return marts.read_standings(warehouse)


def match_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each match, with its source file and changed columns."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    updates, _ = run_concurrently(
        spark,
        lambda: drops.ingest_match_files(warehouse, inputs.match_files()),
        lambda: match_history.init_match_history(warehouse, inputs.matches()),
    )
    match_history.update_match_history(warehouse, updates)
    return warehouse.read(match_history.MATCH_HISTORY)


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each player's team history as SCD Type 2 rows with validity date ranges."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return warehouse.replace(
        history.TEAM_HISTORY,
        history.build_player_team_history(inputs.balls(), inputs.matches()),
    )
