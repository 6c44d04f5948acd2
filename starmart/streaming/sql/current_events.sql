-- The event that counts at each position.
SELECT *
FROM $stream_deliveries_ingest
WHERE list_count([match_id, inning, over_no, ball]) = 4
QUALIFY row_number() OVER (PARTITION BY match_id, inning, over_no, ball ORDER BY sent_at DESC, event_id DESC) = 1
