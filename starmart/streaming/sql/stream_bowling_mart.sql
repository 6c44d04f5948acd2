WITH balls AS $current_events
SELECT * FROM $bowling_careers
