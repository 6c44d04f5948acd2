WITH withdrawn AS (
    SELECT file_id FROM match_lines UNION SELECT file_id FROM delivery_lines ORDER BY file_id LIMIT 1 OFFSET 1
),
landed_balls AS (WITH raw_deliveries AS $delivery_file_rows FROM $silver_deliveries_clean),
versions AS (
    SELECT 'matches' AS source, id AS match_id, file_id, 1 AS row_count, coalesce(result_margin, 0) AS control_total
    FROM (FROM $clean_matches_by_file UNION ALL FROM $landed_matches)
    UNION ALL
    SELECT 'deliveries', match_id, file_id, count(*), sum(coalesce(total_runs, 0))
    FROM (FROM $silver_deliveries_clean UNION ALL BY NAME FROM landed_balls)
    WHERE match_id IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT source, match_id, max(file_id) AS supplier FROM versions GROUP BY ALL),
remaining AS (
    FROM versions ANTI JOIN withdrawn USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY source, match_id ORDER BY file_id DESC NULLS LAST) = 1
)
SELECT source, match_id,
       CASE WHEN row_count IS NULL THEN 'removed' WHEN supplier IN (FROM withdrawn) THEN 'restored'
            ELSE 'untouched' END AS outcome,
       file_id, coalesce(row_count, 0)::BIGINT AS row_count, coalesce(control_total, 0)::BIGINT AS control_total
FROM earlier LEFT JOIN remaining USING (source, match_id)
