WITH wickets AS (SELECT * FROM $silver_deliveries_clean WHERE is_wicket = 1),
credits AS (
    SELECT fielder AS player_name, dismissal_kind FROM wickets WHERE dismissal_kind IN ('caught', 'stumped', 'run out')
    UNION ALL
    SELECT bowler, 'caught' FROM wickets WHERE dismissal_kind = 'caught and bowled'
)
SELECT player_name, coalesce(player_fullname, player_name) AS fielder_name,
       count(*) FILTER (dismissal_kind = 'caught') AS catches,
       count(*) FILTER (dismissal_kind = 'stumped') AS stumpings,
       count(*) FILTER (dismissal_kind = 'run out') AS run_outs, count(*) AS dismissals
FROM credits LEFT JOIN player_names USING (player_name)
WHERE player_name <> 'NA'
GROUP BY ALL
