-- Every version of every staged match. The row is a list whose seventh and eighth items are merged
-- once per step. `staged` keeps the untouched row, and a `file_id` is carried along if there is one.
WITH RECURSIVE listed AS (
    SELECT file_id, list_value(*COLUMNS(* EXCLUDE (file_id))) AS staged
    FROM (SELECT * FROM raw_matches UNION ALL BY NAME SELECT NULL::BIGINT AS file_id WHERE false)
),
versions AS (
    SELECT file_id, staged, staged AS next, NULL::VARCHAR[] AS f, -1 AS step, true AS misaligned FROM listed
    UNION ALL
    SELECT file_id, staged,
           next[1:6] || [next[7] || ',' || next[8]] || next[9:19]
               || [regexp_extract(next[20], '^[^,]*'), coalesce(regexp_replace(next[20], '^[^,]*,?', ''), '')],
           next, step + 1,
           NOT coalesce(regexp_full_match(next[14], 'NA| *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), true)
    FROM versions
    WHERE misaligned AND step < 5
)
SELECT f[1] AS id, f[2] AS season, f[3] AS city, f[4] AS match_date, f[5] AS match_type,
       f[6] AS player_of_match, f[7] AS venue, f[8] AS team1, f[9] AS team2, f[10] AS toss_winner,
       f[11] AS toss_decision, f[12] AS winner, f[13] AS result, f[14] AS result_margin,
       f[15] AS target_runs, f[16] AS target_overs, f[17] AS super_over, f[18] AS method,
       f[19] AS umpire1, f[20] AS umpire2, step, misaligned, step = 5 OR NOT misaligned AS is_last, staged, file_id
FROM versions
WHERE step >= 0
