WITH totals AS (
    SELECT season, batter AS player_name, count(*) AS balls_faced, sum(coalesce(batsman_runs, 0))::BIGINT AS total_runs,
           count(*) FILTER (batsman_runs = 4) AS total_fours, count(*) FILTER (batsman_runs = 6) AS total_sixes
    FROM $silver_deliveries_clean JOIN $silver_matches_clean ON id = match_id
    WHERE batter <> 'NA' AND season IS NOT NULL
    GROUP BY ALL
)
SELECT season,
       row_number() OVER (PARTITION BY season ORDER BY total_runs DESC, balls_faced, player_name)::INTEGER AS place,
       player_name, coalesce(player_fullname, player_name) AS batsman_name, balls_faced, total_runs,
       round(10000 * total_runs / balls_faced) / 100 AS strike_rate, total_fours, total_sixes
FROM totals LEFT JOIN player_names USING (player_name)
QUALIFY place <= 10
