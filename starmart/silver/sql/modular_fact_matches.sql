WITH clean AS (SELECT * REPLACE (coalesce(city, 'Unknown City') AS city) FROM $silver_matches_clean),
members AS $modular_dimensions
SELECT * FROM $keyed_matches
