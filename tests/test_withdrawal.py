"""Tests that a withdrawal and its outcome report avoid unnecessary row-level processing."""

from dataclasses import replace

from starmart.plans import refresh
from starmart.plans.jobs import warehouse_withdraw_drop
from starmart.silver.deliveries import clean_deliveries
from tests.rows import BALL_HEADER, as_line, ball, collect_sorted_tuples, write_tables


def test_withdrawal_cleans_only_restored_matches(spark, tmp_path, monkeypatch):
    def clean_deliveries_spy(df):
        cleaned_keys.extend(collect_sorted_tuples(df, "file_id", "match_id"))
        return clean_deliveries(df)

    cleaned_keys = []
    deliveries_by_file = {
        1: [ball(1, match_id=" 01"), ball(2, match_id=2)],
        2: [ball(6)],
    }
    line_rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, deliveries in deliveries_by_file.items()
        for line_no, text in enumerate([BALL_HEADER, *map(as_line, deliveries)], 1)
    ]
    monkeypatch.setattr(
        refresh,
        "FEEDS",
        (refresh.MATCH_FEED, replace(refresh.BALL_FEED, clean=clean_deliveries_spy)),
    )
    outcomes_df = warehouse_withdraw_drop(
        spark, write_tables(tmp_path, delivery_lines=line_rows)
    )
    assert collect_sorted_tuples(outcomes_df) == [
        ("deliveries", 1, "restored", 1, 1, 1),
        ("deliveries", 2, "untouched", 1, 1, 2),
    ]
    assert cleaned_keys == [(1, " 01")]
