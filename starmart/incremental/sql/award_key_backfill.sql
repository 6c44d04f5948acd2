WITH players AS (
    SELECT player_name, player_fullname IS NOT NULL AS listed,
           row_number() OVER (ORDER BY player_fullname IS NULL, player_name)::INTEGER AS player_id
    FROM player_names FULL JOIN $ball_players USING (player_name)
)
SELECT id AS match_id, player_of_match, player_id AS player_of_match_id,
       CASE WHEN coalesce(player_of_match, 'NA') = 'NA' THEN 'no_award'
            WHEN listed THEN 'linked'
            WHEN NOT listed THEN 'backfilled'
            ELSE 'unresolved' END AS status
FROM $silver_matches_clean LEFT JOIN players ON player_name = nullif(player_of_match, 'NA')
