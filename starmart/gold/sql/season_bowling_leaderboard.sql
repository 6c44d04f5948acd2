WITH totals AS (
    SELECT season, bowler AS player_name, count(*) AS balls_bowled, sum(is_wicket)::BIGINT AS total_wickets,
           sum(coalesce(total_runs, 0)::BIGINT - coalesce(extra_runs, 0))::BIGINT AS runs_conceded,
           round(600 * runs_conceded / balls_bowled) / 100 AS economy_rate
    FROM $silver_deliveries_clean JOIN $silver_matches_clean ON id = match_id
    WHERE bowler <> 'NA' AND season IS NOT NULL
    GROUP BY season, bowler
    HAVING count(*) >= 6
)
SELECT season,
       row_number() OVER (PARTITION BY season ORDER BY total_wickets DESC, economy_rate, player_name)::INTEGER AS place,
       player_name, coalesce(player_fullname, player_name) AS bowler_name, balls_bowled, total_wickets,
       runs_conceded, economy_rate
FROM totals LEFT JOIN player_names USING (player_name)
QUALIFY place <= 10
