-- The clean balls that have a full position.
SELECT * FROM $silver_deliveries_clean WHERE list_count([match_id, inning, over_no, ball]) = 4
