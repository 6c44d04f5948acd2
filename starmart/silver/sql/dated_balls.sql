-- The clean balls of matches that have a date.
SELECT b.*, m.match_date, year(m.match_date)::INTEGER AS match_year
FROM $silver_deliveries_clean AS b
JOIN $silver_matches_clean AS m ON m.id = b.match_id
WHERE m.match_date IS NOT NULL
