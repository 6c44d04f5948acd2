WITH stood AS (
    SELECT DISTINCT id, venue, year(match_date)::INTEGER AS match_year, umpire_name
    FROM (SELECT *, unnest([umpire1, umpire2]) AS umpire_name FROM $silver_matches_clean)
    WHERE umpire_name <> 'NA'
),
usual AS (
    SELECT a.umpire_name, a.match_year, b.umpire_name AS usual_colleague, count(*) AS together
    FROM stood AS a JOIN stood AS b ON a.id = b.id AND a.umpire_name <> b.umpire_name
    GROUP BY a.umpire_name, a.match_year, b.umpire_name
    QUALIFY row_number() OVER (PARTITION BY a.umpire_name, a.match_year ORDER BY count(*) DESC, b.umpire_name) = 1
)
SELECT s.umpire_name, s.match_year, count(*) AS matches, count(DISTINCT nullif(venue, 'NA')) AS venues,
       usual_colleague, coalesce(together, 0) AS matches_together
FROM stood AS s
LEFT JOIN usual AS u ON u.umpire_name = s.umpire_name AND u.match_year IS NOT DISTINCT FROM s.match_year
GROUP BY ALL
