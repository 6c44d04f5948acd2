WITH balls AS $silver_deliveries_clean
SELECT player_id, careers.* FROM $bowling_careers AS careers JOIN $silver_players_top_up USING (player_name)
