import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.inputs import Inputs
from starmart.registry import plain_sql
from starmart.schema import PLAYER_ROLES
from starmart.streaming import events, jobs, match_files
from starmart.streaming.live_tables import BOWLING, SCORES, SCORING_WINDOWS, YEARLY_RUNS
from tests.compare import assert_same_table, run_sql
from tests.rows import SCHEMAS, ball, source

START_TIME = datetime(2024, 5, 1, 10, tzinfo=UTC)


def event(event_id, runs=0, bowled_offset=0, sent_offset=0, **overrides):
    timestamps = {
        "bowled_at": START_TIME + timedelta(seconds=bowled_offset),
        "sent_at": START_TIME + timedelta(seconds=sent_offset),
    }
    return {"event_id": event_id, **timestamps, **ball(runs, **overrides)}


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes events to a new Parquet file and returns the landing directory."""
    landing_dir = tmp_path / "feed"
    file_counter = count()
    landing_dir.mkdir()

    def write_events(*rows):
        if rows:
            pq.write_table(
                pa.Table.from_pylist(rows, SCHEMAS["live_deliveries"]),
                landing_dir / f"{next(file_counter)}.parquet",
            )
        return str(landing_dir)

    return write_events


def test_streaming_fact_matches_feed_with_consistent_player_keys(
    either_spark, messy_dir
):
    fact_df = jobs.stream_fact_deliveries(either_spark, messy_dir)
    player_name_exprs = ", ".join(
        f"nullif({role}, 'NA') AS {role}" for role in PLAYER_ROLES
    )
    delivery_columns = (
        "event_id, match_id, inning, over_no, ball, total_runs, is_wicket"
    )
    expected = run_sql(
        f"SELECT {delivery_columns}, {player_name_exprs} FROM ({plain_sql('stream_deliveries_ingest')})",
        messy_dir,
    )
    assert_same_table(fact_df.select(*expected.column_names), expected)

    name_key_pairs = {
        (row[role], row[f"{role}_id"])
        for row in fact_df.collect()
        for role in PLAYER_ROLES
    } - {(None, None)}
    assert set(
        Counter(value for pair in name_key_pairs for value in pair).values()
    ) == {1}
    known_players = {
        row.player_name
        for row in Inputs(either_spark, messy_dir).player_names().collect()
    }
    assert all(
        (key <= len(known_players)) == (name in known_players)
        for name, key in name_key_pairs
    )
