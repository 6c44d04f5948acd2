WITH matches AS $monolithic_matches_clean,
members AS (
    SELECT *, NULL::VARCHAR AS full_name FROM $match_mentions WHERE member_name IS NOT NULL AND dimension <> 'player'
    UNION
    SELECT 'player', player_name, NULL, player_fullname FROM player_names
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY member_name, city NULLS FIRST)::INTEGER AS member_id,
       member_name, city, full_name
FROM members
