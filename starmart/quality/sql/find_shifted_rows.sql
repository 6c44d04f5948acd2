SELECT * EXCLUDE (step, misaligned, is_last) FROM $shift_repair_trace WHERE step = 0 AND misaligned
