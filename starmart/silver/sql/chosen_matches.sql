-- The repaired text row that stands for each integer id, per file.
SELECT * EXCLUDE (step, misaligned, is_last, staged) REPLACE (try_cast(id AS BIGINT) AS id)
FROM $repair_versions AS v
WHERE is_last AND regexp_full_match(v.id, ' *[+-]?\d+ *') AND try_cast(v.id AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_id, try_cast(v.id AS BIGINT) ORDER BY step DESC, [coalesce('.' || x, '') FOR x IN staged]
) = 1
