SELECT match_id, max(file_id) AS file_id, count(*) AS balls, sum(coalesce(total_runs, 0))::BIGINT AS runs,
       sum(is_wicket)::BIGINT AS wickets
FROM $final_balls
GROUP BY match_id
