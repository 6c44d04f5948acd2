WITH balls AS $placed_balls,
positions AS (
    SELECT match_id, inning, over_no, ball,
           1 + sum(max(is_wicket)) OVER (PARTITION BY match_id, inning ORDER BY over_no, ball) - max(is_wicket) AS stand
    FROM balls
    GROUP BY match_id, inning, over_no, ball
),
paired AS (
    SELECT *,
           if(batter <> non_striker AND 'NA' NOT IN (batter, non_striker),
              list_sort([batter, non_striker]), NULL) AS pair,
           count(pair) OVER (PARTITION BY match_id, inning, stand, pair) AS votes
    FROM balls JOIN positions USING (match_id, inning, over_no, ball)
)
SELECT match_id, inning, stand::INTEGER AS wicket_no,
       first(pair ORDER BY votes DESC, pair)[1] AS player_a, first(pair ORDER BY votes DESC, pair)[2] AS player_b,
       count(*) AS balls, sum(coalesce(total_runs, 0))::BIGINT AS runs,
       (sum(runs) OVER (PARTITION BY match_id, inning ORDER BY stand))::BIGINT AS score_at_end,
       max(is_wicket) = 1 AS broken
FROM paired
GROUP BY match_id, inning, stand
