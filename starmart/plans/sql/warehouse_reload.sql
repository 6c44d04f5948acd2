WITH staged AS $mart_rows,
reloaded AS (WITH raw_matches AS $bronze_matches_load, raw_deliveries AS $bronze_deliveries_load FROM $mart_rows)
SELECT unnest(['before', 'during']) AS reading, * FROM staged
UNION ALL
SELECT 'after', * FROM reloaded
