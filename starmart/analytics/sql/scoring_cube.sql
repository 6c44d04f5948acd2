WITH phased AS (
    SELECT *, CASE WHEN over_no <= 5 THEN 'powerplay' WHEN over_no <= 14 THEN 'middle' ELSE 'death' END AS phase
    FROM $dated_balls
    WHERE inning IN (1, 2) AND over_no BETWEEN 0 AND 19 AND batting_team <> 'NA'
)
SELECT match_year, batting_team, phase, count(*) AS balls, sum(coalesce(total_runs, 0))::BIGINT AS runs,
       sum(is_wicket)::BIGINT AS wickets, count(*) FILTER (batsman_runs IN (4, 6)) AS boundaries,
       6 * runs / balls AS run_rate
FROM phased
GROUP BY CUBE (match_year, batting_team, phase)
HAVING count(*) > 0
