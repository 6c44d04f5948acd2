"""Entity resolution jobs for duplicate dimension members that exact string matching misses."""

from pyspark.sql import DataFrame, SparkSession

from starmart import tables
from starmart.gold.marts import publish_marts
from starmart.identity import franchises, merging, players, venues
from starmart.inputs import Inputs
from starmart.silver.star import store_star_schema
from starmart.storage.warehouse import Warehouse


def franchise_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time results under each team's current name, following rename chains of any length."""
    inputs = Inputs(spark, data_dir)
    return franchises.franchise_standings(inputs.matches(), inputs.team_renames())


def player_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a canonical spelling for each cluster of near-duplicate names within a team."""
    return players.player_name_clusters(Inputs(spark, data_dir).balls())


def player_members_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each name cluster into one player record, and count the fact rows for each surviving player."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    store_star_schema(
        warehouse, inputs.raw_matches(), inputs.raw_deliveries(), inputs.player_names()
    )
    publish_marts(warehouse)
    clusters = players.player_name_clusters(warehouse.read(tables.DELIVERIES_CLEAN))
    merging.merge_players(warehouse, clusters, inputs.player_names())
    return merging.player_appearances(warehouse)


def venue_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each venue to its canonical ground, handling address suffixes, quotes, bracketed text and missing cities."""
    return venues.resolve_venue_aliases(Inputs(spark, data_dir).matches())
