SELECT batting_team AS team_name, year(match_date)::INTEGER AS match_year, count(DISTINCT match_id) AS matches,
       count(*) AS balls, sum(coalesce(total_runs, 0))::BIGINT AS runs
FROM $current_events LEFT JOIN $silver_matches_clean ON id = match_id
WHERE batting_team <> 'NA'
GROUP BY ALL
