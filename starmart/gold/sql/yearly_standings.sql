-- Standings over the relations `matches` and `balls`.
WITH sides AS (
    SELECT DISTINCT id, unnest([team1, team2]) AS team_name, year(match_date)::INTEGER AS match_year,
           winner, toss_winner
    FROM matches
),
results AS (
    SELECT team_name, match_year, count(*) AS total_matches_played,
           count(*) FILTER (winner = team_name) AS total_wins, count(*) FILTER (toss_winner = team_name) AS toss_wins
    FROM sides
    WHERE team_name <> 'NA'
    GROUP BY ALL
)
SELECT *, (
    SELECT coalesce(sum(total_runs), 0)::BIGINT
    FROM balls JOIN matches ON id = match_id
    WHERE batting_team = team_name AND year(match_date) = match_year
) AS total_runs_this_year
FROM results
