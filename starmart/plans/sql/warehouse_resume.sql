WITH raw_matches AS $bronze_matches_load, raw_deliveries AS $bronze_deliveries_load
SELECT * FROM $gold_team_standings
