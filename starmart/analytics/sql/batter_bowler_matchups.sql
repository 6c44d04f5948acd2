SELECT batter, bowler, count(*) AS balls, sum(coalesce(batsman_runs, 0))::BIGINT AS runs,
       count(*) FILTER (batsman_runs = 0) AS dots, count(*) FILTER (batsman_runs IN (4, 6)) AS boundaries,
       count(*) FILTER (
           is_wicket = 1 AND player_dismissed = batter
           AND dismissal_kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')
       ) AS dismissals,
       100 * runs / balls AS strike_rate,
       100 * sum(runs) OVER (PARTITION BY batter) / sum(balls) OVER (PARTITION BY batter) AS overall_strike_rate
FROM $silver_deliveries_clean
WHERE batter <> 'NA' AND bowler <> 'NA'
GROUP BY batter, bowler
