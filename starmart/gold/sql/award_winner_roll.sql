SELECT player_of_match AS player_name, player_fullname, count(*) AS awards, count(DISTINCT season) AS seasons,
       min(match_date) AS first_award, max(match_date) AS last_award
FROM $silver_matches_clean LEFT JOIN player_names AS listed ON listed.player_name = player_of_match
WHERE player_of_match <> 'NA'
GROUP BY player_of_match, player_fullname
