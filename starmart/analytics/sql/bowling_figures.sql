WITH balls AS (
    SELECT *, extras_type NOT IN ('wides', 'noballs') AS legal,
           coalesce(batsman_runs, 0)::BIGINT + if(legal, 0, coalesce(extra_runs, 0)) AS cost,
           count(*) FILTER (legal) OVER spell >= 6 AND sum(cost) OVER spell = 0 AS in_maiden
    FROM $silver_deliveries_clean
    WHERE match_id IS NOT NULL AND inning IS NOT NULL AND bowler <> 'NA'
    WINDOW spell AS (PARTITION BY match_id, inning, over_no, bowler)
)
SELECT match_id, inning, bowler, count(*) FILTER (legal) AS legal_balls,
       count(*) FILTER (extras_type = 'wides') AS wides, count(*) FILTER (extras_type = 'noballs') AS noballs,
       sum(cost)::BIGINT AS runs_conceded,
       count(*) FILTER (
           is_wicket = 1 AND dismissal_kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
       ) AS wickets,
       count(DISTINCT over_no) FILTER (in_maiden) AS maidens, 6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM balls
GROUP BY match_id, inning, bowler
