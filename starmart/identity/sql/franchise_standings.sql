WITH RECURSIVE changes AS (
    SELECT * FROM (SELECT trim(old_name, ' ') AS old, trim(new_name, ' ') AS new, renamed_on FROM team_renames)
    WHERE old <> 'NA' AND new <> 'NA'
),
links AS (SELECT old AS a, new AS b FROM changes UNION SELECT new, old FROM changes),
reach (name, relative) AS (SELECT a, a FROM links UNION SELECT name, b FROM reach JOIN links ON a = relative),
franchises AS (
    SELECT name, first(new ORDER BY renamed_on DESC NULLS LAST, new) AS latest
    FROM reach JOIN changes ON new = relative
    GROUP BY name
),
sides AS (SELECT id, winner, toss_winner, unnest([team1, team2]) AS team FROM $silver_matches_clean),
resolved AS (
    SELECT id, team, coalesce((SELECT latest FROM franchises WHERE name = team), team) AS franchise,
           coalesce((SELECT latest FROM franchises WHERE name = winner), winner) AS won_by,
           coalesce((SELECT latest FROM franchises WHERE name = toss_winner), toss_winner) AS toss_won_by
    FROM sides
    WHERE team <> 'NA'
)
SELECT franchise, count(DISTINCT team) AS names_used, count(DISTINCT id) AS matches,
       count(DISTINCT id) FILTER (won_by = franchise) AS wins,
       count(DISTINCT id) FILTER (toss_won_by = franchise) AS toss_wins
FROM resolved
GROUP BY franchise
