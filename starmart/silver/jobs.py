"""Silver layer jobs. Each builds its dependencies from the staging tables and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from starmart.inputs import Inputs
from starmart.operators.dimensions import Dimension, get_max_key
from starmart.operators.relational import with_columns, union_all
from starmart.operators.repair import repair_by_surplus, repair_shift
from starmart.session import run_concurrently
from starmart.silver import dimensions, facts, star
from starmart.silver.deliveries import store_clean_deliveries
from starmart.silver.dimensions import DIMENSIONS, PLAYERS, TEAMS, UMPIRES, VENUES
from starmart.silver.matches import VENUE_SHIFT, store_clean_matches
from starmart.silver.variants import MODULAR, MONOLITHIC, STANDARD, Variant
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse


def matches_shift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign staged match rows whose columns were shifted right by commas in the venue."""
    return repair_shift(Inputs(spark, data_dir).raw_matches(), VENUE_SHIFT)


def matches_surplus_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign match rows by counting their extra fields, which fixes rows that the default repair gets wrong."""
    return repair_by_surplus(Inputs(spark, data_dir).raw_matches(), VENUE_SHIFT)


def silver_matches_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one repaired, trimmed and typed row per match. Rows without a valid id are quarantined."""
    return store_clean_matches(
        Warehouse.temporary(spark), Inputs(spark, data_dir).raw_matches()
    ).drop("file_id")


def monolithic_matches_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean matches using the monolithic variant: untrimmed text, strict dates, season from the date."""
    raw = Inputs(spark, data_dir).raw_matches()
    return store_clean_matches(Warehouse.temporary(spark), raw, MONOLITHIC).drop(
        "file_id"
    )


def silver_deliveries_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, cast and write all staged deliveries, normalizing the wicket flag to 0 or 1."""
    raw = Inputs(spark, data_dir).raw_deliveries()
    return store_clean_deliveries(Warehouse.temporary(spark), raw).drop("file_id")


def silver_dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension from both team columns of the clean matches."""
    return _store_single_dimension(Inputs(spark, data_dir), TEAMS).read(TEAMS.table)


def silver_dim_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the venue dimension from the (venue, city) pairs of the clean matches."""
    return _store_single_dimension(Inputs(spark, data_dir), VENUES).read(VENUES.table)


def silver_dim_umpires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the umpire dimension from the clean matches."""
    return _store_single_dimension(Inputs(spark, data_dir), UMPIRES).read(UMPIRES.table)


def silver_dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension from the curated list, followed by any award winners missing from it."""
    inputs = Inputs(spark, data_dir)
    players = _store_single_dimension(inputs, PLAYERS).read(PLAYERS.table)
    return with_columns(
        players, curated=f"player_id <= {inputs.player_names().count()}"
    )


def silver_players_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append players who appear only in the deliveries, preserving existing keys."""
    inputs = Inputs(spark, data_dir)
    warehouse = _store_single_dimension(inputs, PLAYERS)
    previous_max_key = get_max_key(warehouse, PLAYERS)
    dimensions.top_up_players(warehouse, inputs.balls())
    return with_columns(
        warehouse.read(PLAYERS.table), added=f"player_id > {previous_max_key}"
    )


def modular_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and list all four dimensions from unrepaired rows using the modular variant."""
    warehouse = Warehouse.temporary(spark)
    dimensions.store_dimensions(
        warehouse, Inputs(spark, data_dir).raw_matches(), variant=MODULAR
    )
    return _list_all_members(warehouse).drop("full_name")


def monolithic_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and list all four dimensions using the monolithic variant: untrimmed names, curated players only."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    matches = store_clean_matches(warehouse, inputs.raw_matches(), MONOLITHIC)
    dimensions.store_dimensions(warehouse, matches, inputs.player_names(), MONOLITHIC)
    dimensions.report_repeated_full_names(warehouse)
    return _list_all_members(warehouse)


def silver_fact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match fact table and return it with its eight dimension keys resolved to names."""
    return _build_match_fact(Inputs(spark, data_dir), STANDARD)


def modular_fact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match fact table against dimensions from unrepaired rows, so repaired venues get a null key."""
    return _build_match_fact(Inputs(spark, data_dir), MODULAR)


def monolithic_fact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monolithic match fact table, where non-curated players and venues without a city get a null key."""
    return _build_match_fact(Inputs(spark, data_dir), MONOLITHIC)


def silver_fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery fact table with sequential ids and return it with team and player keys resolved to names."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def load_teams_and_players() -> None:
        matches = stage(inputs.matches().select("team1", "team2", "player_of_match"))
        dimensions.store_dimensions(
            warehouse, matches, inputs.player_names(), dimensions=[TEAMS, PLAYERS]
        )
        dimensions.top_up_players(warehouse, inputs.balls())

    run_concurrently(
        spark,
        lambda: store_clean_deliveries(warehouse, inputs.raw_deliveries()),
        load_teams_and_players,
    )
    facts.store_delivery_fact(warehouse)
    return facts.read_delivery_fact_with_names(warehouse)


def _store_single_dimension(inputs: Inputs, dimension: Dimension) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    player_names = inputs.player_names() if dimension == PLAYERS else None
    dimensions.store_dimensions(
        warehouse, inputs.matches(), player_names, dimensions=[dimension]
    )
    return warehouse


def _list_all_members(warehouse: Warehouse) -> DataFrame:
    return union_all(
        [dimensions.list_members(warehouse, dimension) for dimension in DIMENSIONS]
    )


def _build_match_fact(inputs: Inputs, variant: Variant) -> DataFrame:
    warehouse = Warehouse.temporary(inputs.spark)
    player_names = inputs.player_names() if variant.curated_players else None
    star.run_together(
        warehouse, star.build_match_stages(inputs.raw_matches(), player_names, variant)
    )
    return facts.read_match_fact_with_names(warehouse)
