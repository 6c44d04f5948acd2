SELECT year(match_date)::INTEGER AS match_year, toss_decision, count(*) AS matches,
       count(*) FILTER (winner = toss_winner) AS toss_winner_won, toss_winner_won / matches AS win_share,
       (win_share - 0.5) / sqrt(0.25 / matches) AS z_score
FROM $silver_matches_clean
WHERE team1 <> team2 AND 'NA' NOT IN (team1, team2) AND winner IN (team1, team2) AND toss_winner IN (team1, team2)
  AND toss_decision IN ('bat', 'field')
GROUP BY match_year, toss_decision
