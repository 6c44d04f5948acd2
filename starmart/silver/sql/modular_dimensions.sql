WITH matches AS (SELECT * FROM raw_matches)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY member_name, city)::INTEGER AS member_id,
       member_name, city
FROM $known_members
