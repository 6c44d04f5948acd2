WITH balls AS (FROM $silver_deliveries_clean WHERE match_id IS NOT NULL AND inning IS NOT NULL),
batted AS (SELECT DISTINCT match_id, inning, unnest([batter, non_striker]) AS player_name FROM balls),
scored AS (SELECT match_id, inning, batter AS player_name, sum(batsman_runs)::BIGINT AS made FROM balls GROUP BY ALL),
dismissed AS (
    SELECT DISTINCT match_id, inning, player_dismissed AS player_name, true AS is_out
    FROM balls
    WHERE is_wicket = 1 AND dismissal_kind IS DISTINCT FROM 'retired hurt'
),
knocks AS (
    SELECT player_name, coalesce(made, 0) AS score, is_out
    FROM batted
    LEFT JOIN scored USING (match_id, inning, player_name)
    LEFT JOIN dismissed USING (match_id, inning, player_name)
    WHERE player_name <> 'NA'
)
SELECT player_name, count(*) AS innings, count(is_out) AS outs, sum(score)::BIGINT AS runs,
       runs / nullif(outs, 0) AS average, max(score) AS highest_score,
       count(*) FILTER (score >= 50 AND score < 100) AS fifties, count(*) FILTER (score >= 100) AS hundreds,
       count(is_out) FILTER (score = 0) AS ducks
FROM knocks
GROUP BY player_name
