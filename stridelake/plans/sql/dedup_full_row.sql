-- Customer records without exact repeats.
SELECT DISTINCT * EXCLUDE (landed_at) FROM customer_landing
