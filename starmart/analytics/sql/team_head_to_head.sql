SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, count(*) AS matches,
       count(*) FILTER (winner = least(team1, team2)) AS team_a_wins,
       count(*) FILTER (winner = greatest(team1, team2)) AS team_b_wins,
       matches - team_a_wins - team_b_wins AS undecided,
       last(id ORDER BY match_date NULLS FIRST, id) AS last_match_id, max(match_date) AS last_match_date,
       last(if(winner IN (team1, team2), winner, NULL) ORDER BY match_date NULLS FIRST, id) AS last_winner
FROM $silver_matches_clean
WHERE team1 <> team2 AND 'NA' NOT IN (team1, team2)
GROUP BY team_a, team_b
