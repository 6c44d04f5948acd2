SELECT *, count(*) OVER (PARTITION BY id) AS versions
FROM $landed_matches
QUALIFY file_id = max(file_id) OVER (PARTITION BY id)
