WITH files AS (
    SELECT 'matches' AS source, file_id FROM match_lines
    UNION
    SELECT 'deliveries', file_id FROM delivery_lines
),
lines AS (
    SELECT 'matches' AS source, file_id, len(string_split(line, ',')) - 20 AS surplus FROM $match_file_lines
    UNION ALL
    SELECT 'deliveries', file_id, len(string_split(line, ',')) - 17 FROM $delivery_file_lines
)
SELECT source, file_id, count(surplus) AS rows_loaded,
       count(*) FILTER (surplus < 0) AS short_lines, count(*) FILTER (surplus > 0) AS long_lines
FROM files LEFT JOIN lines USING (source, file_id)
GROUP BY ALL
