"""Convert a feed with duplicates, late events and corrections into a changelog of inserts and retractions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.merges import filter_by_keys
from starmart.operators.relational import with_columns, aggregate_by, filter_not_null
from starmart.schema import POSITION_KEYS
from starmart.session import run_concurrently
from starmart.storage.warehouse import Warehouse
from starmart.streaming.runner import BatchHandler, start_stream, read_feed


@dataclass(frozen=True)
class LiveTable:
    """An aggregate table over the latest event at each ball position, ordered by `sent_at` and then `event_id`.

    `update` receives a changelog with the position keys, `sent_at`, `event_id` and `columns`. `sign`
    is 1 for an event that became current and -1 for an event that was superseded.
    """

    name: str
    columns: tuple[str, ...]
    update: BatchHandler


def follow_live_tables(
    warehouse: Warehouse,
    landing: str,
    live_tables: Sequence[LiveTable],
    every: str | None = None,
) -> StreamingQuery:
    """Start a single feed stream that updates all of `live_tables` atomically in each micro-batch."""
    stream_name = "_and_".join(
        sorted(table.name.partition(".")[2] for table in live_tables)
    )
    for table in live_tables:
        if warehouse.note(f"stream of {table.name}", stream_name) != stream_name:
            raise ValueError(
                f"{table.name} is kept by another stream, and would count every ball twice"
            )

    def process_batch(transaction: Warehouse, events_df: DataFrame) -> None:
        changes = _append_to_changelog(
            transaction, f"live.events_for_{stream_name}", events_df
        )
        run_concurrently(
            transaction.spark,
            *(partial(table.update, transaction, changes) for table in live_tables),
        )
        for table in live_tables:
            transaction.set_note(f"stream of {table.name}", stream_name)

    columns = sorted({column for table in live_tables for column in table.columns})
    valid_df = filter_not_null(read_feed(warehouse.spark, landing), POSITION_KEYS)
    feed_df = valid_df.selectExpr(
        *POSITION_KEYS, f"struct(sent_at, event_id, {', '.join(columns)}) AS event"
    )
    return start_stream(warehouse, stream_name, feed_df, process_batch, every)


def _append_to_changelog(
    warehouse: Warehouse, log_table: str, events_df: DataFrame
) -> DataFrame:
    """Write each newly current event and the one it supersedes to the append-only log, and return signed changes."""
    warehouse.declare(log_table, with_columns(events_df, displaced="event"))
    history_df = filter_by_keys(
        warehouse.read(log_table), events_df.select("match_id").distinct(), ["match_id"]
    )
    candidates_df = history_df.selectExpr(
        *POSITION_KEYS, "event", "true AS logged"
    ).union(events_df.selectExpr("*", "false"))
    latest_df = aggregate_by(
        candidates_df,
        POSITION_KEYS,
        event="max(event)",
        displaced="max(event) FILTER (WHERE logged)",
    )
    appended_df = warehouse.append(
        log_table, latest_df.filter("NOT event.event_id <=> displaced.event_id")
    )
    signed_df = appended_df.selectExpr(
        *POSITION_KEYS, "stack(2, 1L, event, -1L, displaced) AS (sign, version)"
    )
    return signed_df.filter("version IS NOT NULL").selectExpr(
        *POSITION_KEYS, "sign", "version.*"
    )
