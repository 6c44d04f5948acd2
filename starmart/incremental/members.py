"""Incremental maintenance of dimensions and the foreign keys that reference them. Assigned keys never change."""

from functools import partial

from pyspark.sql import DataFrame

from starmart import tables
from starmart.functions.text import known
from starmart.operators.dimensions import extend_dimension, update_members
from starmart.operators.merges import merge_rows
from starmart.session import run_concurrently
from starmart.silver.dimensions import MATCH_MEMBERS, PLAYERS
from starmart.silver.facts import with_dimension_keys
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse


def extend_match_dimensions(warehouse: Warehouse, matches: DataFrame) -> int:
    """Insert new teams, venues and umpires from cleaned matches, and return the number of members added."""
    with warehouse.atomic() as txn:
        tasks = (
            partial(extend_dimension, txn, dimension, get_members(matches))
            for dimension, get_members in MATCH_MEMBERS.items()
        )
        return sum(run_concurrently(warehouse.spark, *tasks))


def upsert_full_names(warehouse: Warehouse, player_names: DataFrame) -> DataFrame:
    """Upsert the curated names into the player dimension, and return each member with its `outcome`."""
    with warehouse.atomic() as txn:
        existing = txn.read(PLAYERS.table).withColumnRenamed(
            "player_fullname", "former_name"
        )
        renamed = stage(
            existing.join(player_names, "player_name").filter(
                "player_fullname <> former_name"
            )
        )
        update_members(txn, PLAYERS, renamed.drop("former_name"))
        extend_dimension(txn, PLAYERS, player_names)

    listed_names = player_names.withColumnRenamed("player_fullname", "listed_name")
    outcome = """CASE WHEN former_name IS NULL THEN 'inserted'
                      WHEN listed_name IS NULL THEN 'unlisted'
                      WHEN listed_name = former_name THEN 'unchanged'
                      ELSE 'updated' END"""
    return (
        warehouse.read(PLAYERS.table)
        .join(existing.drop(PLAYERS.key), "player_name", "left")
        .join(listed_names, "player_name", "left")
        .selectExpr(*PLAYERS.columns, f"{outcome} AS outcome")
    )


def backfill_award_keys(warehouse: Warehouse) -> None:
    """Backfill null player-of-the-match keys in the match fact table for late-arriving dimension members."""
    with warehouse.atomic() as txn:
        missing_keys = (
            txn.read(tables.FACT_MATCHES)
            .filter("player_of_match_id IS NULL")
            .select("match_id")
        )
        with_keys = with_dimension_keys(
            txn,
            missing_keys.join(_read_awards(txn), "match_id"),
            "match_id",
            {PLAYERS: ["player_of_match"]},
        )
        resolved = stage(
            with_keys.filter("player_of_match_id IS NOT NULL").drop("player_of_match")
        )

        def fill_keys(df: DataFrame) -> DataFrame:
            return df.drop("player_of_match_id").join(resolved, "match_id")

        if not resolved.isEmpty():
            merge_rows(txn, tables.FACT_MATCHES, resolved, ["match_id"], fill_keys)


def award_key_status(warehouse: Warehouse, member_count_at_load: int) -> DataFrame:
    """Return each match's award key status, given the size of the dimension when the fact table was loaded."""
    status = f"""CASE WHEN NOT {known("player_of_match")} THEN 'no_award'
                      WHEN player_of_match_id <= {member_count_at_load} THEN 'linked'
                      WHEN player_of_match_id IS NOT NULL THEN 'backfilled'
                      ELSE 'unresolved' END"""
    awards = warehouse.read(tables.FACT_MATCHES).join(
        _read_awards(warehouse), "match_id"
    )
    return awards.selectExpr(
        "match_id", "player_of_match", "player_of_match_id", f"{status} AS status"
    )


def _read_awards(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(tables.MATCHES_CLEAN).selectExpr(
        "id AS match_id", "player_of_match"
    )
