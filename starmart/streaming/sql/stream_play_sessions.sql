WITH times AS (
    SELECT *, epoch_us(bowled_at) - lag(epoch_us(bowled_at)) OVER (PARTITION BY match_id ORDER BY bowled_at) AS gap
    FROM (SELECT DISTINCT match_id, bowled_at FROM $stream_deliveries_ingest)
    WHERE match_id IS NOT NULL AND bowled_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY match_id ORDER BY bowled_at) AS session FROM times
)
SELECT match_id, min(bowled_at) AS session_start, max(bowled_at) AS session_end, count(*) AS ball_times,
       first(gap ORDER BY bowled_at) // 1000000 AS pause_seconds
FROM numbered
GROUP BY match_id, session
