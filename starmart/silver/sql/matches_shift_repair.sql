SELECT * EXCLUDE (step, misaligned, is_last, staged, file_id), step AS shifts FROM $repair_versions WHERE is_last
