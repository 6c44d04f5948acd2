WITH events AS (
    SELECT *, list_count([match_id, inning, over_no, ball]) = 4 AS placed,
           row_number() OVER (PARTITION BY match_id, inning, over_no, ball ORDER BY sent_at, event_id) AS version,
           (epoch_us(sent_at) - epoch_us(bowled_at)) / 1e6 AS delay
    FROM $stream_deliveries_ingest
    JOIN (SELECT event_id, count(*) - 1 AS extra FROM live_deliveries GROUP BY event_id) USING (event_id)
)
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_on, count(*) AS events, sum(extra)::BIGINT AS repeats,
       count(*) FILTER (placed AND version > 1) AS corrections, count(*) FILTER (NOT placed) AS unplaced,
       count(*) FILTER (bowled_at IS NULL) AS untimed, count(*) FILTER (delay > 60) AS late,
       count(*) FILTER (sent_at < bowled_at) AS sent_before_bowled, max(delay) AS longest_delay_seconds
FROM events
GROUP BY sent_on
