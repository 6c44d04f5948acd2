WITH careers AS (
    SELECT bowler, count(*) AS innings, sum(f.legal_balls)::BIGINT AS legal_balls, sum(f.maidens)::BIGINT AS maidens,
           sum(f.runs_conceded)::BIGINT AS runs_conceded, sum(f.wickets)::BIGINT AS wickets,
           count(*) FILTER (f.wickets >= 5) AS five_wicket_hauls,
           first(f.wickets || '/' || f.runs_conceded ORDER BY f.wickets DESC, f.runs_conceded) AS best_figures
    FROM $bowling_figures AS f
    GROUP BY bowler
)
SELECT *, runs_conceded / nullif(wickets, 0) AS average, legal_balls / nullif(wickets, 0) AS strike_rate,
       6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM careers
