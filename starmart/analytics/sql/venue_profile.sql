WITH scored AS (
    SELECT *, (
        SELECT sum(coalesce(total_runs, 0))::BIGINT FROM $silver_deliveries_clean WHERE match_id = id AND inning = 1
    ) AS score
    FROM $silver_matches_clean
    WHERE venue <> 'NA'
)
SELECT venue AS venue_name, coalesce(city, 'Unknown City') AS city, count(*) AS matches,
       count(*) FILTER (result = 'runs') AS defended, count(*) FILTER (result = 'wickets') AS chased,
       count(*) FILTER (toss_decision = 'field') AS chose_field,
       count(*) FILTER (winner = toss_winner AND winner <> 'NA') AS toss_winner_won,
       count(score) AS scored_matches, avg(score) AS average_score, max(score) AS highest_score
FROM scored
GROUP BY ALL
