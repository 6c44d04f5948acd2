WITH raw_deliveries AS (SELECT DISTINCT * FROM live_deliveries)
SELECT * FROM $silver_deliveries_clean
