-- Career bowling over a relation `balls`.
SELECT bowler AS player_name, coalesce(player_fullname, bowler) AS bowler_name, count(*) AS balls_bowled,
       round(10 * count(*) / 6) / 10 AS overs_bowled, (sum(total_runs) - sum(extra_runs))::BIGINT AS runs_conceded,
       sum(is_wicket)::BIGINT AS total_wickets, round(600 * runs_conceded / count(*)) / 100 AS economy_rate
FROM balls LEFT JOIN player_names AS listed ON listed.player_name = bowler
WHERE bowler <> 'NA'
GROUP BY bowler, player_fullname
HAVING count(*) >= 6
