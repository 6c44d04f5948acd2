WITH matches AS $matches_upsert, balls AS $final_balls
SELECT * FROM $yearly_standings
