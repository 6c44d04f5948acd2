-- For each match, the balls of the highest file that holds it, or else its staged balls.
WITH landed AS (WITH raw_deliveries AS $delivery_file_rows SELECT * FROM $silver_deliveries_clean)
SELECT *
FROM (FROM $silver_deliveries_clean UNION ALL BY NAME FROM landed WHERE match_id IS NOT NULL)
QUALIFY rank() OVER (PARTITION BY match_id ORDER BY file_id DESC NULLS LAST) = 1
