"""End-to-end warehouse jobs. Each restores the archived files and processes them through every layer."""

from pyspark.sql import DataFrame, SparkSession

from starmart import tables
from starmart.gold.marts import publish_marts
from starmart.inputs import Inputs
from starmart.operators.relational import with_columns, union_all
from starmart.plans.build import WarehouseBuild, build_warehouse
from starmart.plans.refresh import refresh_warehouse, get_match_lineage, withdraw_drop
from starmart.plans.summary import snapshot_marts, summarize_warehouse
from starmart.quality.submissions import VALIDATION_RESULTS, SubmissionValidator
from starmart.schema import DELIVERY_COLUMNS, MATCH_COLUMNS
from starmart.session import run_concurrently
from starmart.silver.star import store_star_schema
from starmart.silver.variants import MODULAR, MONOLITHIC, STANDARD, Variant
from starmart.sources.delimited import create_empty_staging_df
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten tables and three views from the source files, and return their control totals."""
    return _build_and_summarize(Inputs(spark, data_dir), STANDARD)


def warehouse_build_modular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse with the modular variant, which creates the dimensions before repairing rows."""
    return _build_and_summarize(Inputs(spark, data_dir), MODULAR)


def warehouse_build_monolithic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse with the monolithic variant: strict dates, untrimmed match text, curated players."""
    return _build_and_summarize(Inputs(spark, data_dir), MONOLITHIC)


def warehouse_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a build after the match fact table, resume from persisted state, and return the standings."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    landing_dirs = run_concurrently(spark, inputs.match_files, inputs.delivery_files)
    WarehouseBuild(warehouse, *landing_dirs, inputs.player_names()).prepare()
    reopened = Warehouse(spark, warehouse.root, warehouse.prefix)
    build_warehouse(reopened, *landing_dirs, inputs.player_names())
    return reopened.published(tables.STANDINGS_MART)


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a published warehouse, pausing midway, and snapshot the views before, during and after."""
    inputs = Inputs(spark, data_dir)
    warehouse, landing_dirs = _prepare_published_warehouse(
        inputs, inputs.raw_matches(), inputs.raw_deliveries()
    )

    def take_snapshot(phase: str) -> DataFrame:
        return stage(snapshot_marts(warehouse).selectExpr(f"'{phase}' AS reading", "*"))

    before = take_snapshot("before")
    WarehouseBuild(warehouse, *landing_dirs, inputs.player_names()).prepare()
    during = take_snapshot("during")
    build_warehouse(
        Warehouse(spark, warehouse.root, warehouse.prefix),
        *landing_dirs,
        inputs.player_names(),
    )
    return union_all([before, during, take_snapshot("after")])


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the files into a warehouse built from the staging tables, and return the standings."""
    inputs = Inputs(spark, data_dir)
    warehouse, landing_dirs = _prepare_published_warehouse(
        inputs, inputs.raw_matches(), inputs.raw_deliveries()
    )
    refresh_warehouse(warehouse, *landing_dirs)
    return warehouse.published(tables.STANDINGS_MART)


def warehouse_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the files into an empty warehouse, and return each submission's result and row counts."""
    inputs = Inputs(spark, data_dir)
    warehouse, landing_dirs = _prepare_published_warehouse(
        inputs,
        create_empty_staging_df(spark, MATCH_COLUMNS),
        create_empty_staging_df(spark, DELIVERY_COLUMNS),
    )
    refresh_warehouse(
        warehouse, *landing_dirs, SubmissionValidator(inputs.player_names())
    )
    verdicts = warehouse.read(VALIDATION_RESULTS)
    with_lineage = verdicts.join(
        get_match_lineage(warehouse), ["source", "file_id", "match_id"], "left"
    )
    return with_lineage.selectExpr(
        *verdicts.columns, "coalesce(row_count, 0) AS stored_rows"
    )


def warehouse_withdraw_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all file drops, roll back the second, and report the outcome for each match and ball log."""
    inputs = Inputs(spark, data_dir)
    warehouse, landing_dirs = _prepare_published_warehouse(
        inputs, inputs.raw_matches(), inputs.raw_deliveries()
    )
    refresh_warehouse(warehouse, *landing_dirs)
    lineage_before = get_match_lineage(warehouse).selectExpr(
        "source", "match_id", "file_id AS earlier_file_id"
    )
    file_ids = (
        inputs.match_lines().union(inputs.delivery_lines()).select("file_id").distinct()
    )
    for (file_id,) in file_ids.orderBy("file_id").take(2)[1:]:
        withdraw_drop(warehouse, file_id)
    outcome_expr = "if(row_count IS NULL, 'removed', if(file_id <=> earlier_file_id, 'untouched', 'restored'))"
    comparison = with_columns(
        lineage_before.join(
            get_match_lineage(warehouse), ["source", "match_id"], "left"
        ),
        outcome=outcome_expr,
    )
    report = comparison.fillna(0, ["row_count", "control_total"])
    return report.select(
        "source", "match_id", "outcome", "file_id", "row_count", "control_total"
    )


def _prepare_published_warehouse(
    inputs: Inputs, raw_matches: DataFrame, raw_deliveries: DataFrame
) -> tuple[Warehouse, list[str]]:
    """Publish a warehouse from the staged rows and return it with the restored match and delivery directories."""
    warehouse = Warehouse.temporary(inputs.spark)
    *landing_dirs, _ = run_concurrently(
        inputs.spark,
        inputs.match_files,
        inputs.delivery_files,
        lambda: store_star_schema(
            warehouse, raw_matches, raw_deliveries, inputs.player_names()
        ),
    )
    publish_marts(warehouse)
    return warehouse, landing_dirs


def _build_and_summarize(inputs: Inputs, variant: Variant) -> DataFrame:
    warehouse = Warehouse.temporary(inputs.spark)
    landing_dirs = run_concurrently(
        inputs.spark, inputs.match_files, inputs.delivery_files
    )
    build_warehouse(
        warehouse,
        *landing_dirs,
        inputs.player_names() if variant.curated_players else None,
        variant,
    )
    return summarize_warehouse(warehouse)
