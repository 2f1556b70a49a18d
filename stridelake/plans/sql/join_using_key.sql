-- Accelerometer readings of curated customers.
-- uses: customer_curated
SELECT "user" AS join_email, "timestamp", x, y, z
FROM accelerometer_trusted
WHERE "user" IN (SELECT email FROM customer_curated)
