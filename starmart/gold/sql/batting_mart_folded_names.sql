WITH balls AS (
    SELECT lower(batter) AS name_key, batter, batsman_runs, count(*) OVER (PARTITION BY batter) AS uses
    FROM $silver_deliveries_clean
)
SELECT name_key, first(batter ORDER BY uses DESC, batter) AS player_name, count(DISTINCT batter) AS spellings,
       count(*) AS balls_faced, sum(batsman_runs)::BIGINT AS total_runs,
       round(10000 * sum(batsman_runs) / count(*)) / 100 AS strike_rate,
       count(*) FILTER (batsman_runs = 4) AS total_fours, count(*) FILTER (batsman_runs = 6) AS total_sixes
FROM balls
WHERE name_key <> 'na'
GROUP BY name_key
