WITH typed AS (
    SELECT id, file_id, day AS match_date,
           try_cast(regexp_extract(if('/' IN season, season[:4], season), '^ *([+-]?\d+) *\z', 1) AS INTEGER) AS season,
           if(coalesce(result_margin, 'NA') = 'NA', 0, margin) AS result_margin,
           if(coalesce(target_runs, 'NA') = 'NA', 0, runs) AS target_runs,
           if(coalesce(target_overs, 'NA') = 'NA', 0, overs)::DECIMAL(4, 1) AS target_overs,
           trim(COLUMNS('city|type|player|venue|team|toss|winner|^result\z|super|method|umpire'), ' ')
    FROM $read_matches
)
SELECT id, season, city, match_date, match_type, player_of_match, venue, team1, team2, toss_winner, toss_decision,
       winner, result, result_margin, target_runs, target_overs, super_over, method, umpire1, umpire2, file_id
FROM typed
