WITH balls AS $silver_deliveries_clean,
entries AS (
    SELECT 'batting' AS board, player_name AS name, batsman_name AS display_name,
           total_runs AS score, balls_faced AS volume
    FROM $batting_careers
    WHERE total_runs IS NOT NULL
    UNION ALL
    SELECT 'bowling', player_name, bowler_name, total_wickets, balls_bowled FROM $bowling_careers
    UNION ALL
    SELECT 'teams', team_name, team_name, sum(total_wins)::BIGINT, sum(total_matches_played)::BIGINT
    FROM $gold_team_standings
    GROUP BY team_name
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY score DESC, volume, name)::INTEGER AS place,
       name, display_name, score, volume
FROM entries
QUALIFY place <= 10
