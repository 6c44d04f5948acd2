"""Upsert cleaned matches from a landing directory, regardless of the order in which files arrive."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.incremental.drops import ingest_match_files
from starmart.operators.merges import merge_rows
from starmart.operators.relational import with_columns, aggregate_by
from starmart.schema import MATCH_COLUMNS
from starmart.silver.matches import clean_matches
from starmart.sources.delimited import create_empty_staging_df
from starmart.storage.warehouse import Warehouse
from starmart.streaming.runner import start_stream, create_landing_reader

LIVE_MATCHES = "live.matches_clean"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_match_file_stream(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> StreamingQuery:
    """Upsert match files as they arrive, keeping the row with the highest `file_id` for each match.

    The stream only discovers file paths. The contents are read in parallel, as in any other load.
    """
    spark = warehouse.spark
    empty_matches_df = clean_matches(create_empty_staging_df(spark, MATCH_COLUMNS))
    warehouse.declare(
        LIVE_MATCHES, with_columns(empty_matches_df, file_id="0L", versions="0L")
    )
    reader = create_landing_reader(spark).options(recursiveFileLookup=True)
    files = reader.load(landing, "binaryFile", _BINARY_FILE_SCHEMA).select(
        "_metadata.file_path"
    )
    return start_stream(warehouse, LIVE_MATCHES, files, _merge_files, every)


def _merge_files(warehouse: Warehouse, files: DataFrame) -> None:
    paths = [unquote(row.file_path) for row in files.collect()]
    incoming_df = with_columns(ingest_match_files(warehouse, paths), versions="1L")

    def merge_latest_records(existing_df: DataFrame) -> DataFrame:
        latest_expr = f"max_by(struct({', '.join(MATCH_COLUMNS)}, file_id), file_id)"
        merged_df = aggregate_by(
            existing_df.unionByName(incoming_df),
            ["id"],
            newest=latest_expr,
            versions="sum(versions)",
        )
        return merged_df.selectExpr("newest.*", "versions")

    merge_rows(
        warehouse,
        LIVE_MATCHES,
        incoming_df.select("id").distinct(),
        ["id"],
        merge_latest_records,
    )
