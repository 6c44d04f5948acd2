WITH balls AS (
    SELECT match_id, inning, over_no, ball, b AS whole_row,
           count(DISTINCT b) OVER (PARTITION BY match_id, inning, over_no, ball) AS versions
    FROM $silver_deliveries_clean AS b
    WHERE match_id IS NOT NULL AND inning IS NOT NULL AND over_no IS NOT NULL AND ball >= 1
)
SELECT match_id, inning, over_no, count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated_rows,
       count(DISTINCT ball) FILTER (versions > 1) AS conflicting_balls,
       max(ball) - count(DISTINCT ball) AS missing_balls
FROM balls
GROUP BY ALL
HAVING repeated_rows > 0 OR conflicting_balls > 0 OR missing_balls > 0
