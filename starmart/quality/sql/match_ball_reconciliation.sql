SELECT coalesce(id, b.match_id) AS match_id, count(b.match_id) AS balls,
       (sum(coalesce(total_runs, 0)) FILTER (inning = 1))::BIGINT AS first_innings_runs, target_runs,
       CASE WHEN id IS NULL THEN 'no_match'
            WHEN balls = 0 THEN 'no_balls'
            WHEN first_innings_runs IS NULL OR coalesce(target_runs, 0) < 1 OR method <> 'NA' THEN 'not_comparable'
            WHEN target_runs - 1 = first_innings_runs THEN 'agrees'
            ELSE 'differs' END AS status
FROM $silver_matches_clean FULL JOIN (FROM $silver_deliveries_clean WHERE match_id IS NOT NULL) AS b ON id = b.match_id
GROUP BY id, b.match_id, target_runs, method
