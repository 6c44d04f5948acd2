WITH sent AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_id NULLS FIRST) AS arrival
    FROM (FROM $clean_matches_by_file UNION ALL FROM $landed_matches)
),
cells AS (SELECT id, arrival, to_json(struct_pack(*COLUMNS(* EXCLUDE (file_id, arrival)))) AS cells FROM sent),
changes AS (
    SELECT ours.id, ours.arrival,
           [name FOR name IN json_keys(ours.cells) IF (ours.cells ->> name) IS DISTINCT FROM (theirs.cells ->> name)]
           AS changed
    FROM cells AS ours JOIN cells AS theirs ON ours.id = theirs.id AND ours.arrival = theirs.arrival + 1
)
SELECT sent.* EXCLUDE (file_id, arrival), (row_number() OVER versions)::INTEGER AS version, file_id AS from_file_id,
       lead(file_id) OVER versions AS to_file_id, array_to_string(changed, ',') AS changed_columns
FROM sent LEFT JOIN changes USING (id, arrival)
WHERE arrival = 1 OR len(changed) > 0
WINDOW versions AS (PARTITION BY id ORDER BY arrival)
