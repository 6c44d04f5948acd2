"""Merge newly landed files into the clean tables. For each match, the highest `file_id` takes precedence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart import tables
from starmart.bronze.loads import DELIVERY_FILES, MATCH_FILES, read_files_with_id
from starmart.operators.merges import ChangeSet, replace_groups
from starmart.operators.relational import with_columns, anti_join
from starmart.session import run_concurrently
from starmart.silver.deliveries import CAST_RULES, clean_deliveries
from starmart.silver.matches import clean_matches, find_rejected_matches
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

MATCHES_QUARANTINE = "quarantine.landed_matches"
DELIVERIES_QUARANTINE = "quarantine.landed_deliveries"


def ingest_match_files(warehouse: Warehouse, paths: str | list[str]) -> DataFrame:
    """Read match files once and process their rows with `ingest_matches`."""
    return ingest_matches(
        warehouse, stage(read_files_with_id(warehouse.spark, MATCH_FILES, paths))
    )


def ingest_delivery_files(warehouse: Warehouse, paths: str | list[str]) -> DataFrame:
    """Read delivery files once and process their rows with `ingest_balls`."""
    return ingest_balls(
        warehouse, stage(read_files_with_id(warehouse.spark, DELIVERY_FILES, paths))
    )


def ingest_matches(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Clean and deduplicate matches to one row per `file_id` and id. Rows without a valid id are quarantined."""
    matches, _ = run_concurrently(
        warehouse.spark,
        lambda: stage(clean_matches(staged, per=["file_id"])),
        lambda: _quarantine(
            warehouse, MATCHES_QUARANTINE, find_rejected_matches(staged)
        ),
    )
    return matches


def ingest_balls(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return cleaned deliveries with their `file_id`. Rows without a valid match id are quarantined."""
    rejected = staged.filter(f"{CAST_RULES['match_id']} IS NULL")
    _quarantine(
        warehouse,
        DELIVERIES_QUARANTINE,
        with_columns(rejected, reason="'match_id_not_integer'"),
    )
    return clean_deliveries(staged).filter("match_id IS NOT NULL")


def upsert_matches(warehouse: Warehouse, updates: DataFrame) -> ChangeSet:
    """Upsert into the clean matches table, inserting new matches and fully replacing corrected ones."""
    return replace_groups(warehouse, tables.MATCHES_CLEAN, updates, "id", "file_id")


def replace_match_deliveries(
    warehouse: Warehouse, updates: DataFrame, order_by: Sequence[str] = ()
) -> ChangeSet:
    """Merge deliveries into the clean table, sorted by `order_by` if given. A re-sent match has all its rows replaced."""
    return replace_groups(
        warehouse, tables.DELIVERIES_CLEAN, updates, "match_id", "file_id", order_by
    )


def _quarantine(warehouse: Warehouse, table: str, rejected: DataFrame) -> None:
    """Append rejected rows idempotently, skipping files that are already in the quarantine table."""
    with warehouse.atomic() as draft:
        draft.declare(table, rejected)
        draft.append(
            table,
            anti_join(
                rejected, draft.read(table).select("file_id").distinct(), ["file_id"]
            ),
        )
