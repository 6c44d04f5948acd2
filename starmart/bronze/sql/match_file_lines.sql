-- The data lines of the match files.
SELECT file_id, regexp_replace(line_text, '\r\z', '') AS line
FROM match_lines
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id) AND trim(line, ' ') <> ''
