-- The chosen rows, with what their date and numbers say when they are readable.
SELECT *,
       CASE WHEN regexp_full_match(match_date, ' *\d{4}-\d\d-\d\d *') AND match_date NOT LIKE '%0000-%'
            THEN try_cast(trim(match_date, ' ') AS DATE) END AS day,
       try_cast(regexp_extract(result_margin, '^ *([+-]?\d+) *\z', 1) AS INTEGER) AS margin,
       try_cast(regexp_extract(target_runs, '^ *([+-]?\d+) *\z', 1) AS INTEGER) AS runs,
       try_cast(regexp_extract(target_overs, '^ *([+-]?(\d+\.?\d*|\.\d+)) *\z', 1) AS DECIMAL(4, 1)) AS overs
FROM $chosen_matches
