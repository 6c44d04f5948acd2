SELECT row_number() OVER (ORDER BY old.player_id NULLS LAST, player_name)::INTEGER AS player_id, player_name,
       coalesce(player_fullname, player_name) AS player_fullname, old.player_id IS NULL AS added
FROM $silver_dim_players AS old FULL JOIN $ball_players USING (player_name)
