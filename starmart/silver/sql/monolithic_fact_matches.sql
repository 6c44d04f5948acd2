WITH clean AS $monolithic_matches_clean, members AS $monolithic_dimensions
SELECT * FROM $keyed_matches
