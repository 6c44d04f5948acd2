WITH match_text AS (SELECT id, season, match_date, result_margin, target_runs, target_overs FROM $matches_shift_repair),
ball_text AS (SELECT match_id, inning, over_no, ball, batsman_runs, extra_runs, total_runs FROM raw_deliveries),
cells (table_name, column_name, raw_value) AS (
    SELECT 'raw_matches', name, value FROM (UNPIVOT match_text ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_deliveries', name, value FROM (UNPIVOT ball_text ON COLUMNS(*))
),
counted AS (
    SELECT *, count(*) AS occurrences,
           trim(if(column_name = 'season' AND '/' IN raw_value, raw_value[:4], raw_value), ' ') AS text
    FROM cells
    GROUP BY table_name, column_name, raw_value
)
SELECT * EXCLUDE (text)
FROM counted
WHERE NOT CASE
    WHEN raw_value = 'NA' THEN column_name IN ('result_margin', 'target_runs', 'target_overs')
    WHEN column_name = 'match_date'
        THEN text SIMILAR TO '\d{4}-\d\d-\d\d' AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
    WHEN column_name = 'target_overs'
        THEN text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)' AND try_cast(text AS DECIMAL(4, 1)) IS NOT NULL
    WHEN column_name IN ('id', 'match_id') THEN text SIMILAR TO '[+-]?\d+' AND try_cast(text AS BIGINT) IS NOT NULL
    ELSE text SIMILAR TO '[+-]?\d+' AND try_cast(text AS INTEGER) IS NOT NULL
END
