WITH RECURSIVE sides AS (
    SELECT unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent, winner
    FROM $silver_matches_clean
    WHERE team1 <> team2 AND 'NA' NOT IN (team1, team2) AND winner IN (team1, team2)
),
ratings (iteration, team_name, matches, wins, strength) AS (
    SELECT DISTINCT 0, team, 0::BIGINT, 0::BIGINT, 1::DOUBLE FROM sides
    UNION ALL
    SELECT own.iteration + 1, team, count(*), count(*) FILTER (winner = team),
           (count(*) FILTER (winner = team) + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM sides JOIN ratings AS own ON own.team_name = team JOIN ratings AS other ON other.team_name = opponent
    WHERE own.iteration < 20
    GROUP BY own.iteration, team, own.strength
)
SELECT * EXCLUDE (iteration) FROM ratings WHERE iteration = 20
