-- The distinct known names of a relation `matches`, trimmed.
SELECT DISTINCT dimension, trim(m.member_name, ' ') AS member_name,
       if(dimension = 'venue', coalesce(trim(m.city, ' '), 'Unknown City'), NULL) AS city
FROM $match_mentions AS m
WHERE m.member_name <> 'NA'
