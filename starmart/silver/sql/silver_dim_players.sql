SELECT member_id AS player_id, member_name AS player_name, coalesce(full_name, member_name) AS player_fullname,
       full_name IS NOT NULL AS curated
FROM $standard_dimensions
WHERE dimension = 'player'
