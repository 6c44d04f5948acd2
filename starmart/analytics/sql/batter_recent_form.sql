WITH outings AS (
    SELECT batter, match_id, match_date, count(*) AS balls, sum(coalesce(batsman_runs, 0))::BIGINT AS runs
    FROM $dated_balls
    WHERE batter <> 'NA'
    GROUP BY ALL
)
SELECT *, (sum(runs) OVER career)::BIGINT AS career_runs, (sum(runs) OVER recent)::BIGINT AS form_runs,
       100 * form_runs / sum(balls) OVER recent AS form_strike_rate,
       (match_date - lag(match_date) OVER career)::INTEGER AS days_since_last
FROM outings
WINDOW career AS (PARTITION BY batter ORDER BY match_date, match_id),
       recent AS (PARTITION BY batter ORDER BY match_date, match_id ROWS 4 PRECEDING)
