SELECT * EXCLUDE (staged, file_id) FROM $repair_versions
