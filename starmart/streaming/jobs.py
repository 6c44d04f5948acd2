"""Streaming jobs that replay recorded input.

The input is replayed as several file drops. After each drop, the stream starts, processes the available
data and stops, so every micro-batch after the first runs in a stream resumed from its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.inputs import Inputs
from starmart.operators.dimensions import store_dimension
from starmart.silver.dimensions import PLAYERS
from starmart.silver.matches import store_clean_matches
from starmart.sources.replay import replay_feed, replay_files
from starmart.storage.warehouse import Warehouse
from starmart.streaming import events, live_tables, match_files, sessions
from starmart.streaming.corrections import LiveTable, follow_live_tables

NUM_DROPS = 3

StreamFactory = Callable[[Warehouse, str], StreamingQuery]


def stream_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest match files as they arrive, keeping the latest row and a version count for each match."""
    warehouse = Warehouse.temporary(spark)
    for landing in replay_files(Inputs(spark, data_dir).match_lines(), NUM_DROPS):
        match_files.start_match_file_stream(warehouse, landing).awaitTermination()
    return warehouse.read(match_files.LIVE_MATCHES)


def stream_deliveries_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the live feed and store each event exactly once, even if it is redelivered."""
    warehouse = Warehouse.temporary(spark)
    _run_feed_stream(warehouse, data_dir, events.follow_deliveries)
    return warehouse.read(events.LIVE_DELIVERIES)


def stream_fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live deliveries fact table, assigning a stable surrogate key to each new player."""
    warehouse = Warehouse.temporary(spark)
    store_dimension(warehouse, PLAYERS, Inputs(spark, data_dir).player_names())
    _run_feed_stream(warehouse, data_dir, events.follow_delivery_fact)
    return events.read_live_fact_with_names(warehouse)


def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the score and latest ball of each innings, handling duplicates, late events and corrections."""
    warehouse = Warehouse.temporary(spark)
    _run_feed_stream(warehouse, data_dir, _make_live_table_stream(live_tables.SCORES))
    return live_tables.live_scores(warehouse)


def stream_bowling_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the bowling mart, retracting each corrected ball from the previously credited bowler."""
    warehouse = Warehouse.temporary(spark)
    _run_feed_stream(warehouse, data_dir, _make_live_table_stream(live_tables.BOWLING))
    return live_tables.live_bowling_mart(
        warehouse, Inputs(spark, data_dir).player_names()
    )


def stream_team_year_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live run totals by team and year, looking up the year in the stored matches."""
    warehouse = Warehouse.temporary(spark)
    store_clean_matches(warehouse, Inputs(spark, data_dir).raw_matches())
    _run_feed_stream(
        warehouse, data_dir, _make_live_table_stream(live_tables.YEARLY_RUNS)
    )
    return warehouse.read(live_tables.YEARLY_RUNS.name)


def stream_scoring_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each team's scoring totals in ten-minute windows that slide every five minutes."""
    warehouse = Warehouse.temporary(spark)
    _run_feed_stream(
        warehouse, data_dir, _make_live_table_stream(live_tables.SCORING_WINDOWS)
    )
    return live_tables.scoring_spans(warehouse)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each live match, recording the pause before each session of play."""
    warehouse = Warehouse.temporary(spark)
    _run_feed_stream(warehouse, data_dir, sessions.follow_play_sessions)
    return warehouse.read(sessions.PLAY_SESSIONS)


def _make_live_table_stream(table: LiveTable) -> StreamFactory:
    return partial(follow_live_tables, live_tables=[table])


def _run_feed_stream(
    warehouse: Warehouse, data_dir: str, stream_factory: StreamFactory
) -> None:
    for landing in replay_feed(
        Inputs(warehouse.spark, data_dir).live_deliveries(), NUM_DROPS
    ):
        stream_factory(warehouse, landing).awaitTermination()
