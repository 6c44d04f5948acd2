-- The staged rows of the ball-by-ball files, each with its file.
WITH pieces AS (SELECT file_id, string_split(line, ',') AS p FROM $delivery_file_lines)
SELECT f[1] AS match_id, f[2] AS inning, f[3] AS batting_team, f[4] AS bowling_team, f[5] AS over_no,
       f[6] AS ball, f[7] AS batter, f[8] AS bowler, f[9] AS non_striker, f[10] AS batsman_runs,
       f[11] AS extra_runs, f[12] AS total_runs, f[13] AS extras_type, f[14] AS is_wicket,
       f[15] AS player_dismissed, f[16] AS dismissal_kind, f[17] AS fielder, file_id
FROM (SELECT file_id, [nullif(x, '') FOR x IN p[1:16] || [array_to_string(p[17:], ',')]] AS f FROM pieces)
