"""Health metrics for the live scoring feed."""

from pyspark.sql import DataFrame

from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    union_all,
    filter_not_null,
)
from starmart.schema import POSITION_KEYS
from starmart.silver.deliveries import clean_deliveries

LATE_AFTER_SECONDS = 60

_SENT_DATE = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"


def compute_feed_health(feed: DataFrame) -> DataFrame:
    """Compute feed metrics per UTC send date. A correction is any event after the first one sent for a ball."""
    messages = clean_deliveries(
        feed.select("event_id", "bowled_at", "sent_at", *POSITION_KEYS)
    )
    events = with_columns(
        aggregate_by(messages, messages.columns, deliveries="count(*)"),
        sent_on=_SENT_DATE,
        delay="(unix_micros(sent_at) - unix_micros(bowled_at)) / 1e6",
        placed=" AND ".join(f"{column} IS NOT NULL" for column in POSITION_KEYS),
    )
    first_events = aggregate_by(
        filter_not_null(messages, POSITION_KEYS),
        POSITION_KEYS,
        sent_on=f"min({_SENT_DATE})",
    )
    return aggregate_by(
        union_all([events, first_events.selectExpr("sent_on", "true AS first_report")]),
        ["sent_on"],
        events="count(event_id)",
        repeats="sum(deliveries - 1)",
        corrections="count_if(placed) - count(first_report)",
        unplaced="count_if(NOT placed)",
        untimed="count(event_id) - count(delay)",
        late=f"count_if(delay > {LATE_AFTER_SECONDS})",
        sent_before_bowled="count_if(delay < 0)",
        longest_delay_seconds="max(delay)",
    )
