"""SCD Type 2 history of matches, recording each version's source file and changed columns.

A late-arriving file can fall between two applied files and turn an unchanged re-send into a new version.
A snapshot is therefore kept per match and file, and versions are recomputed only for the matches in new files.
"""

from pyspark.sql import DataFrame

from starmart.operators.relational import with_columns, semi_join, anti_join
from starmart.schema import MATCH_COLUMNS
from starmart.sources.delimited import with_file_id
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

MATCH_HISTORY = "silver.match_history"
_MATCH_SNAPSHOTS = "silver.matches_as_sent"


def init_match_history(warehouse: Warehouse, matches: DataFrame) -> None:
    """Write cleaned matches as initial versions, overwriting any existing history."""
    with warehouse.atomic() as txn:
        txn.replace(
            MATCH_HISTORY,
            build_match_versions(txn.replace(_MATCH_SNAPSHOTS, with_file_id(matches))),
        )


def update_match_history(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Merge cleaned rows into the history. The merge is idempotent, and files may arrive out of order."""
    with warehouse.atomic() as txn:
        existing = txn.read(_MATCH_SNAPSHOTS)
        new_rows = stage(
            anti_join(
                incoming,
                semi_join(existing, incoming, ["id", "file_id"]),
                ["id", "file_id"],
            )
        )
        if not new_rows.isEmpty():
            txn.append(_MATCH_SNAPSHOTS, new_rows)
            affected_ids = new_rows.select("id").distinct()
            versions = build_match_versions(
                semi_join(existing, affected_ids, ["id"]).unionByName(new_rows)
            )
            txn.append(MATCH_HISTORY, versions, replacing=affected_ids)


def build_match_versions(snapshots: DataFrame) -> DataFrame:
    """Drop consecutive duplicate snapshots and number the rest as `version`. Expects one row per `id` and `file_id`."""
    window = "OVER (PARTITION BY id ORDER BY file_id NULLS FIRST)"
    with_previous = with_columns(
        snapshots, previous=f"lag(struct({', '.join(MATCH_COLUMNS)})) {window}"
    )
    change_exprs = ", ".join(
        f"if({column} <=> previous.{column}, NULL, '{column}')"
        for column in MATCH_COLUMNS
    )
    with_changes = with_columns(
        with_previous,
        changed_columns=f"if(previous IS NULL, NULL, concat_ws(',', {change_exprs}))",
    )
    return with_changes.filter("changed_columns IS DISTINCT FROM ''").selectExpr(
        *MATCH_COLUMNS,
        f"row_number() {window} AS version",
        "file_id AS from_file_id",
        f"lead(file_id) {window} AS to_file_id",
        "changed_columns",
    )
