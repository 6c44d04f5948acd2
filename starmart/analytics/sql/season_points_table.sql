WITH sides AS (
    SELECT id, season, winner, unnest([team1, team2]) AS team_name, unnest([team2, team1]) AS opponent
    FROM $silver_matches_clean
    WHERE match_type = 'League' AND season IS NOT NULL AND team1 <> team2 AND 'NA' NOT IN (team1, team2)
),
balls AS (
    SELECT *, extras_type NOT IN ('wides', 'noballs') AS legal FROM $silver_deliveries_clean WHERE inning IN (1, 2)
)
SELECT season, team_name, count(DISTINCT id) AS played, count(DISTINCT id) FILTER (winner = team_name) AS won,
       count(DISTINCT id) FILTER (winner = opponent) AS lost, played - won - lost AS no_result,
       2 * won + no_result AS points,
       coalesce(sum(total_runs) FILTER (batting_team = team_name), 0)::BIGINT AS runs_for,
       count(*) FILTER (legal AND batting_team = team_name) AS balls_for,
       coalesce(sum(total_runs) FILTER (batting_team = opponent), 0)::BIGINT AS runs_against,
       count(*) FILTER (legal AND batting_team = opponent) AS balls_against,
       6 * runs_for / nullif(balls_for, 0) - 6 * runs_against / nullif(balls_against, 0) AS net_run_rate
FROM sides LEFT JOIN balls ON match_id = id
GROUP BY season, team_name
