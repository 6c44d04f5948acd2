WITH balls AS (
    SELECT *, count(*) OVER (PARTITION BY match_id, inning, batting_team) AS votes
    FROM $silver_deliveries_clean
    WHERE match_id IS NOT NULL AND inning IS NOT NULL
)
SELECT match_id, inning,
       first(b.batting_team ORDER BY votes DESC, b.batting_team) FILTER (b.batting_team <> 'NA') AS batting_team,
       sum(coalesce(total_runs, 0))::BIGINT AS runs, sum(coalesce(extra_runs, 0))::BIGINT AS extras,
       sum(is_wicket)::BIGINT AS wickets, count(*) FILTER (extras_type NOT IN ('wides', 'noballs')) AS legal_balls,
       format('{}.{}', legal_balls // 6, legal_balls % 6) AS overs, 6 * runs / nullif(legal_balls, 0) AS run_rate
FROM balls AS b
GROUP BY match_id, inning
