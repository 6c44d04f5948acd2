SELECT * FROM $standings_incremental
