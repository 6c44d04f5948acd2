WITH old AS (WITH matches AS $silver_matches_clean SELECT * FROM $known_members),
landed AS (WITH matches AS $landed_matches SELECT * FROM $known_members),
members AS (SELECT *, false AS added FROM old UNION ALL SELECT *, true FROM (FROM landed EXCEPT FROM old))
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY added, member_name, city)::INTEGER AS member_id,
       member_name, city, added
FROM members
WHERE dimension <> 'player'
