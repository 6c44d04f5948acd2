-- Names the list `f` of a relation `fields` as the match columns.
SELECT f[1] AS id, f[2] AS season, f[3] AS city, f[4] AS match_date, f[5] AS match_type,
       f[6] AS player_of_match, f[7] AS venue, f[8] AS team1, f[9] AS team2, f[10] AS toss_winner,
       f[11] AS toss_decision, f[12] AS winner, f[13] AS result, f[14] AS result_margin,
       f[15] AS target_runs, f[16] AS target_overs, f[17] AS super_over, f[18] AS method,
       f[19] AS umpire1, f[20] AS umpire2, file_id
FROM (SELECT file_id, [nullif(x, '') FOR x IN f] AS f FROM fields)
