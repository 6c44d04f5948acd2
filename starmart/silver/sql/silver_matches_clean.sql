SELECT * EXCLUDE (file_id) FROM $clean_matches_by_file
