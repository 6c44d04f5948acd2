SELECT * EXCLUDE (file_id, day, margin, runs, overs) REPLACE (
    year(day)::INTEGER AS season,
    day AS match_date,
    if(result_margin = 'NA', 0, margin) AS result_margin,
    if(target_runs = 'NA', 0, runs) AS target_runs,
    if(target_overs = 'NA', 0, overs)::DECIMAL(4, 1) AS target_overs
)
FROM $read_matches AS m
WHERE m.match_date IS NULL OR day IS NOT NULL
