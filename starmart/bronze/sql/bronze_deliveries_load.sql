SELECT * EXCLUDE (file_id) FROM $delivery_file_rows
