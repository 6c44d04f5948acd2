SELECT *
FROM (FROM $clean_matches_by_file UNION ALL FROM $landed_matches)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC NULLS LAST) = 1
