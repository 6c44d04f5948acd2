-- Takes one field at a time off the front of each line; a sound line is used up after exactly 20.
WITH RECURSIVE scan AS (
    SELECT file_id, line || ',' AS rest, []::VARCHAR[] AS f FROM $match_file_lines
    UNION ALL
    SELECT file_id, substr(rest, length(head) + 1),
           list_append(f, if(head LIKE '"%', replace(head[2:-3], '""', '"'), head[:-2]))
    FROM (SELECT *, regexp_extract(rest, '^("([^"]|"")*"|[^",]*),') AS head FROM scan)
    WHERE head <> '' AND len(f) < 20
),
fields AS (SELECT file_id, f FROM scan WHERE len(f) = 20 AND rest = '')
SELECT * EXCLUDE (file_id) FROM $match_fields
