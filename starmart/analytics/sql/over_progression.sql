WITH balls AS $silver_deliveries_clean,
overs AS (SELECT DISTINCT match_id, inning, over_no FROM balls)
SELECT o.match_id, o.inning, o.over_no,
       (sum(coalesce(total_runs, 0)) FILTER (b.over_no = o.over_no))::BIGINT AS over_runs,
       (sum(is_wicket) FILTER (b.over_no = o.over_no))::BIGINT AS over_wickets,
       sum(coalesce(total_runs, 0))::BIGINT AS runs, sum(is_wicket)::BIGINT AS wickets,
       count(*) FILTER (extras_type NOT IN ('wides', 'noballs')) AS legal_balls,
       6 * runs / nullif(legal_balls, 0) AS run_rate,
       if(o.inning = 2 AND target_runs > 0, greatest(0, target_runs - runs), NULL) AS runs_needed
FROM overs AS o
JOIN balls AS b ON b.match_id = o.match_id AND b.inning = o.inning AND b.over_no <= o.over_no
LEFT JOIN $silver_matches_clean ON id = o.match_id
GROUP BY o.match_id, o.inning, o.over_no, target_runs
