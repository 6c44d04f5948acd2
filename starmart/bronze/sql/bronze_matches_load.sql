SELECT * EXCLUDE (file_id) FROM $match_file_rows
