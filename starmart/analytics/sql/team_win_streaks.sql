-- Writes each team's results as a string of W and L, and searches it.
WITH sides AS (
    SELECT DISTINCT id, match_date, winner, unnest([team1, team2]) AS team_name
    FROM $silver_matches_clean
    WHERE match_date IS NOT NULL
),
histories AS (
    SELECT team_name, list(match_date ORDER BY match_date, id) AS dates,
           string_agg(if(winner = team_name, 'W', 'L'), '' ORDER BY match_date, id) AS results
    FROM sides
    WHERE team_name <> 'NA'
    GROUP BY team_name
),
searched AS (
    SELECT *, list_max(string_split(results, 'L')) AS best, if(best = '', NULL, strpos(results, best)) AS start
    FROM histories
)
SELECT team_name, len(dates) AS matches, length(best) AS longest_streak, dates[start] AS streak_from,
       dates[start + length(best) - 1] AS streak_to, length(string_split(results, 'L')[-1]) AS current_streak
FROM searched
