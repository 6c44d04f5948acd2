WITH cells AS (
    SELECT 'raw_matches' AS table_name, *
    FROM (SELECT *, true AS present FROM raw_matches UNION ALL BY NAME SELECT false AS present)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (present))))
    UNION ALL
    SELECT 'raw_deliveries', *
    FROM (SELECT *, true AS present FROM raw_deliveries UNION ALL BY NAME SELECT false AS present)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (present))))
)
SELECT table_name, column_name, count(*) FILTER (present) AS row_count,
       count(*) FILTER (present AND value IS NULL) AS null_values, count(*) FILTER (value = 'NA') AS na_values,
       count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_values,
       count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
FROM cells
GROUP BY ALL
