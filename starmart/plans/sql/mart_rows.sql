-- The rows of all three marts in one table, without keys.
WITH matches AS $silver_matches_clean, balls AS $silver_deliveries_clean
SELECT relation, player_name, team_name, match_year, * EXCLUDE (relation, player_name, team_name, match_year)
FROM (
    SELECT 'gold.mart_batsman_performance' AS relation, * FROM $batting_careers
    UNION ALL BY NAME
    SELECT 'gold.mart_bowler_performance' AS relation, * FROM $bowling_careers
    UNION ALL BY NAME
    SELECT 'gold.mart_team_standings' AS relation, * FROM $yearly_standings
)
