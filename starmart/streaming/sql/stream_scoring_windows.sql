WITH spans AS (
    SELECT *, to_timestamp(300 * (floor(epoch(bowled_at) / 300) - unnest([0, 1]))) AS window_start
    FROM $current_events
    WHERE bowled_at IS NOT NULL AND batting_team <> 'NA'
)
SELECT batting_team, window_start, to_timestamp(epoch(window_start) + 600) AS window_end, count(*) AS balls,
       sum(coalesce(total_runs, 0))::BIGINT AS runs, sum(is_wicket)::BIGINT AS wickets,
       count(*) FILTER (batsman_runs IN (4, 6)) AS boundaries
FROM spans
GROUP BY ALL
