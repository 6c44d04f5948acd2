SELECT batter, count(*) AS estimated_balls, (sum(count(*)) OVER ())::BIGINT AS total_balls
FROM $silver_deliveries_clean
WHERE batter <> 'NA'
GROUP BY batter
QUALIFY 1000 * estimated_balls >= total_balls
