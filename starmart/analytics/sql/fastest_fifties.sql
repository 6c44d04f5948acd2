WITH progress AS (
    SELECT *, sum(coalesce(batsman_runs, 0)) OVER so_far AS score,
           count(*) FILTER (extras_type <> 'wides') OVER so_far AS balls_taken
    FROM $dated_balls
    WHERE list_count([inning, over_no, ball]) = 3 AND batter <> 'NA'
    WINDOW so_far AS (PARTITION BY match_id, inning, batter ORDER BY over_no, ball)
),
fifties AS (
    FROM progress WHERE score >= 50
    QUALIFY row_number() OVER (PARTITION BY match_id, inning, batter ORDER BY over_no, ball) = 1
)
SELECT match_year, row_number() OVER quickest::INTEGER AS place, batter, match_id, inning, match_date, balls_taken,
       over_no AS reached_in_over
FROM fifties
WINDOW quickest AS (PARTITION BY match_year ORDER BY balls_taken, match_date, match_id, inning, batter)
QUALIFY place <= 10
