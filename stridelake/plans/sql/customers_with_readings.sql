-- Customer records whose normalised email has readings.
-- uses: distinct_keys
SELECT * EXCLUDE (landed_at)
FROM (SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM customer_landing)
WHERE email IN (FROM distinct_keys)
