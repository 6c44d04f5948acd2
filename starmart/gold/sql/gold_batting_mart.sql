WITH balls AS $silver_deliveries_clean
SELECT player_id, careers.* FROM $batting_careers AS careers JOIN $silver_players_top_up USING (player_name)
