WITH clean AS (SELECT * REPLACE (coalesce(city, 'Unknown City') AS city) FROM $silver_matches_clean),
members AS (SELECT * FROM $standard_dimensions WHERE member_name <> 'NA')
SELECT * FROM $keyed_matches
