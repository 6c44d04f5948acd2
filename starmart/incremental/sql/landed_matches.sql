-- Each match file, cleaned on its own.
WITH raw_matches AS $match_file_rows
SELECT * FROM $clean_matches_by_file
