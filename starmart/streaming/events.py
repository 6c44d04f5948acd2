"""Deduplicate and store live feed events, with or without player surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.merges import filter_by_keys
from starmart.operators.relational import anti_join
from starmart.schema import PLAYER_ROLES, POSITION_KEYS
from starmart.silver.dimensions import PLAYERS, top_up_players
from starmart.silver.facts import with_dimension_keys, with_dimension_members
from starmart.storage.warehouse import Warehouse
from starmart.streaming.runner import start_stream, read_feed

LIVE_DELIVERIES = "live.deliveries"
LIVE_FACT = "live.fact_deliveries"

_FACT_MEASURES = ("event_id", *POSITION_KEYS, "total_runs", "is_wicket")
_ROLES = {PLAYERS: PLAYER_ROLES}


def follow_deliveries(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> StreamingQuery:
    """Append cleaned events, deduplicated by `event_id`. A correction is a separate event, so the original is kept."""

    def append_batch(transaction: Warehouse, events_df: DataFrame) -> None:
        transaction.append(
            LIVE_DELIVERIES, _filter_new_events(transaction, LIVE_DELIVERIES, events_df)
        )

    return start_stream(
        warehouse,
        LIVE_DELIVERIES,
        read_feed(warehouse.spark, landing),
        append_batch,
        every,
    )


def follow_delivery_fact(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> StreamingQuery:
    """Insert new players into the player dimension, then append new events with their surrogate keys."""

    def append_batch(transaction: Warehouse, events_df: DataFrame) -> None:
        top_up_players(transaction, events_df)
        fact_df = with_dimension_keys(
            transaction,
            _filter_new_events(transaction, LIVE_FACT, events_df),
            "event_id",
            _ROLES,
        )
        transaction.append(LIVE_FACT, fact_df.drop(*PLAYER_ROLES))

    feed_df = read_feed(warehouse.spark, landing).select(*_FACT_MEASURES, *PLAYER_ROLES)
    return start_stream(warehouse, LIVE_FACT, feed_df, append_batch, every)


def read_live_fact_with_names(warehouse: Warehouse) -> DataFrame:
    """Read the live fact table and look up the short name for each player key."""
    return with_dimension_members(
        warehouse, warehouse.read(LIVE_FACT), "event_id", _ROLES
    )


def _filter_new_events(
    warehouse: Warehouse, table: str, events_df: DataFrame
) -> DataFrame:
    deduplicated_df = events_df.dropDuplicates(["event_id"])
    if not warehouse.has(table):
        return deduplicated_df
    return anti_join(
        deduplicated_df,
        filter_by_keys(warehouse.read(table), deduplicated_df, ["event_id"]),
        ["event_id"],
    )
