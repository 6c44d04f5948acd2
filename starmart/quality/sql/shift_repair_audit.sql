SELECT id, coalesce(len(string_split(staged[20], ',')) - 1, 0)::INTEGER AS surplus_fields, step AS shifts,
       CASE WHEN misaligned THEN 'capped'
            WHEN step < surplus_fields THEN 'missed'
            WHEN step > surplus_fields THEN 'overshifted'
            WHEN staged[7] IS NOT NULL AND venue IS NULL THEN 'venue_lost' END AS verdict,
       venue, team1, result_margin
FROM $repair_versions
WHERE is_last AND verdict IS NOT NULL
