WITH balls AS $final_balls
SELECT * FROM $batting_careers
