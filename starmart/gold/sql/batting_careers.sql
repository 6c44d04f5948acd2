-- Career batting over a relation `balls`. One division of exact integers keeps rounding ties exact.
SELECT batter AS player_name, coalesce(player_fullname, batter) AS batsman_name, count(*) AS balls_faced,
       sum(batsman_runs)::BIGINT AS total_runs, round(10000 * sum(batsman_runs) / count(*)) / 100 AS strike_rate,
       count(*) FILTER (batsman_runs = 4) AS total_fours, count(*) FILTER (batsman_runs = 6) AS total_sixes
FROM balls LEFT JOIN player_names AS listed ON listed.player_name = batter
WHERE batter <> 'NA'
GROUP BY batter, player_fullname
