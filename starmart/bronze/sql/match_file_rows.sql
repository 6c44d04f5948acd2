-- The staged rows of the match files, each with its file.
WITH pieces AS (SELECT file_id, string_split(line, ',') AS p FROM $match_file_lines),
fields AS (SELECT file_id, p[1:19] || [array_to_string(p[20:], ',')] AS f FROM pieces)
SELECT * FROM $match_fields
