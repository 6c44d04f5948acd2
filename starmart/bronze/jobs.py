"""Staging jobs. Each restores the archived files, loads them and returns the stored rows."""

from pyspark.sql import DataFrame, SparkSession

from starmart.bronze import loads
from starmart.bronze.loads import DELIVERY_FILES, MATCH_FILES, SourceFileSpec
from starmart.inputs import Inputs
from starmart.session import run_concurrently
from starmart.sources.replay import replay_files
from starmart.storage.warehouse import Warehouse


def bronze_matches_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match files as strings, preserving shifted and extra fields for downstream repair."""
    files = Inputs(spark, data_dir).match_files()
    return loads.load_files(Warehouse.temporary(spark), MATCH_FILES, files).drop(
        "file_id"
    )


def bronze_deliveries_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ball-by-ball files as strings, one row per data line."""
    files = Inputs(spark, data_dir).delivery_files()
    return loads.load_files(Warehouse.temporary(spark), DELIVERY_FILES, files).drop(
        "file_id"
    )


def bronze_matches_quoted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match files as quoted CSV to preserve commas in venue names, and quarantine malformed lines."""
    files = Inputs(spark, data_dir).match_files()
    return loads.load_quoted_files(Warehouse.temporary(spark), MATCH_FILES, files).drop(
        "file_id"
    )


def bronze_append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files incrementally in two batches, rerun with no new files, and return the load ledger."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def load_incrementally(kind: SourceFileSpec, lines: DataFrame) -> None:
        for landing in replay_files(lines, drops=2):
            loads.append_new_files(warehouse, kind, landing)
        loads.append_new_files(warehouse, kind, landing)

    run_concurrently(
        spark,
        lambda: load_incrementally(MATCH_FILES, inputs.match_lines()),
        lambda: load_incrementally(DELIVERY_FILES, inputs.delivery_lines()),
    )
    return loads.read_load_ledger(warehouse)
