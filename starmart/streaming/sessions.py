"""Sessionize live matches into periods of continuous play, separated by innings breaks and rain delays."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.merges import merge_rows, filter_by_keys
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    anti_join,
    filter_not_null,
)
from starmart.storage.warehouse import Warehouse
from starmart.streaming.runner import start_stream, read_feed

PLAY_SESSIONS = "live.play_sessions"
MAX_GAP_SECONDS = 600

_BALL_TIMES = "live.ball_times"
_BALL_TIME_COLUMNS = ("match_id", "bowled_at")
_MICROS_PER_SECOND = 1_000_000


def follow_play_sessions(
    warehouse: Warehouse, landing: str, every: str | None = None
) -> StreamingQuery:
    """Update the stored sessions as events arrive. A late event may merge two sessions into one."""
    times = filter_not_null(
        read_feed(warehouse.spark, landing).select(*_BALL_TIME_COLUMNS),
        _BALL_TIME_COLUMNS,
    )
    return start_stream(warehouse, PLAY_SESSIONS, times, _update_sessions, every)


def merge_play_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each match's play intervals that overlap or are at most `MAX_GAP_SECONDS` apart."""
    window_spec = "PARTITION BY match_id ORDER BY session_start"
    max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gaps_df = with_columns(
        intervals_df,
        gap=f"unix_micros(session_start) - unix_micros({max_previous_end})",
    )
    is_break = f"gap > {MAX_GAP_SECONDS * _MICROS_PER_SECOND}"
    return aggregate_by(
        with_columns(gaps_df, breaks=f"count_if({is_break}) OVER ({window_spec})"),
        ["match_id", "breaks"],
        session_start="min(session_start)",
        session_end="max(session_end)",
        ball_times="sum(ball_times)",
        pause_seconds=f"max(if({is_break}, gap DIV {_MICROS_PER_SECOND}, NULL))",
    ).drop("breaks")


def _update_sessions(warehouse: Warehouse, times: DataFrame) -> None:
    warehouse.declare(_BALL_TIMES, times)
    existing_times_df = filter_by_keys(
        warehouse.read(_BALL_TIMES), times.select("match_id").distinct(), ["match_id"]
    )
    new_times_df = warehouse.append(
        _BALL_TIMES, anti_join(times.distinct(), existing_times_df, _BALL_TIME_COLUMNS)
    )
    # Pre-aggregate into time buckets too short to contain a break, so the per-match window
    # function processes one row per bucket instead of one per ball.
    buckets_df = aggregate_by(
        new_times_df,
        ["match_id", f"window(bowled_at, '{MAX_GAP_SECONDS} seconds') AS slot"],
        session_start="min(bowled_at)",
        session_end="max(bowled_at)",
        ball_times="count(*)",
    ).drop("slot")
    warehouse.declare(PLAY_SESSIONS, merge_play_intervals(buckets_df))
    merge_rows(
        warehouse,
        PLAY_SESSIONS,
        new_times_df.select("match_id").distinct(),
        ["match_id"],
        lambda sessions_df: merge_play_intervals(
            sessions_df.drop("pause_seconds").unionByName(buckets_df)
        ),
    )
