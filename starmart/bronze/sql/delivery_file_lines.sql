-- The data lines of the ball-by-ball files.
SELECT file_id, regexp_replace(line_text, '\r\z', '') AS line
FROM delivery_lines
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id) AND trim(line, ' ') <> ''
