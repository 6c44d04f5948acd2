WITH matches AS $silver_matches_clean,
members AS (SELECT * FROM $known_members UNION SELECT 'player', player_name, NULL FROM player_names)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY player_name IS NULL, member_name, city)::INTEGER AS member_id,
       member_name, city, player_fullname AS full_name
FROM members LEFT JOIN player_names ON dimension = 'player' AND player_name = member_name
