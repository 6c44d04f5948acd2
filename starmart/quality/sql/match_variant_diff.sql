WITH standard AS (SELECT id AS match_id, coalesce('.' || COLUMNS(*), '') FROM $silver_matches_clean),
monolithic AS (SELECT id AS match_id, coalesce('.' || COLUMNS(*), '') FROM $monolithic_matches_clean)
SELECT match_id AS id, count(theirs.value) = 0 AS refused,
       string_agg(name, ',' ORDER BY list_position(
           ['id', 'season', 'city', 'match_date', 'match_type', 'player_of_match', 'venue', 'team1', 'team2',
            'toss_winner', 'toss_decision', 'winner', 'result', 'result_margin', 'target_runs', 'target_overs',
            'super_over', 'method', 'umpire1', 'umpire2'], name)
       ) FILTER (ours.value <> theirs.value) AS differing_columns
FROM (UNPIVOT standard ON COLUMNS(* EXCLUDE (match_id))) AS ours
LEFT JOIN (UNPIVOT monolithic ON COLUMNS(* EXCLUDE (match_id))) AS theirs USING (match_id, name)
GROUP BY match_id
HAVING refused OR differing_columns IS NOT NULL
