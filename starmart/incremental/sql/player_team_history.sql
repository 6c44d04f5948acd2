WITH shown AS (
    SELECT match_date, unnest([batter, non_striker, bowler]) AS player_name,
           unnest([batting_team, batting_team, bowling_team]) AS team_name
    FROM $dated_balls
),
days AS (
    SELECT player_name, match_date, team_name
    FROM shown
    WHERE player_name <> 'NA' AND team_name <> 'NA'
    GROUP BY player_name, match_date, team_name
    QUALIFY row_number() OVER (PARTITION BY player_name, match_date ORDER BY count(*) DESC, team_name) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY match_date)
              - row_number() OVER (PARTITION BY player_name, team_name ORDER BY match_date) AS island
    FROM days
)
SELECT player_name, team_name, min(match_date) AS valid_from,
       lead(min(match_date)) OVER (PARTITION BY player_name ORDER BY min(match_date)) AS valid_to,
       count(*) AS match_days
FROM islands
GROUP BY player_name, team_name, island
