-- Counts the last thirteen columns from the end of the row; whatever is left over is the venue.
-- A row without its last column has no end to count from, and is repaired in the usual way.
WITH unpacked AS (
    SELECT list_value(*COLUMNS(* EXCLUDE (umpire2))) || coalesce(string_split(umpire2, ','), [NULL]) AS f
    FROM raw_matches
    WHERE umpire2 IS NOT NULL
)
SELECT f[1] AS id, f[2] AS season, f[3] AS city, f[4] AS match_date, f[5] AS match_type, f[6] AS player_of_match,
       list_reduce(f[7:-14], lambda whole, piece: whole || ',' || piece) AS venue,
       f[-13] AS team1, f[-12] AS team2, f[-11] AS toss_winner, f[-10] AS toss_decision, f[-9] AS winner,
       f[-8] AS result, f[-7] AS result_margin, f[-6] AS target_runs, f[-5] AS target_overs, f[-4] AS super_over,
       f[-3] AS method, f[-2] AS umpire1, f[-1] AS umpire2, (len(f) - 20)::INTEGER AS shifts,
       NOT coalesce(regexp_full_match(f[-7], 'NA| *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), true) AS misaligned
FROM unpacked
UNION ALL BY NAME
SELECT * EXCLUDE (step, is_last, staged, file_id), step AS shifts
FROM $repair_versions
WHERE is_last AND staged[20] IS NULL
