WITH matches AS $silver_matches_clean, balls AS $silver_deliveries_clean
SELECT * FROM $yearly_standings
