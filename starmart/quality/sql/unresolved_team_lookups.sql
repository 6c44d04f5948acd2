WITH matches AS $silver_matches_clean,
balls AS $silver_deliveries_clean,
mentions (role, team_name, match_id) AS (
    SELECT 'toss_winner', toss_winner, id FROM matches
    UNION ALL SELECT 'winner', winner, id FROM matches
    UNION ALL SELECT 'batting_team', batting_team, match_id FROM balls
    UNION ALL SELECT 'bowling_team', bowling_team, match_id FROM balls
)
SELECT role, team_name, count(*) AS fact_rows, count(DISTINCT match_id) AS matches, min(match_id) AS first_match_id
FROM mentions ANTI JOIN (SELECT unnest([team1, team2]) AS team_name FROM matches) USING (team_name)
WHERE team_name <> 'NA'
GROUP BY ALL
