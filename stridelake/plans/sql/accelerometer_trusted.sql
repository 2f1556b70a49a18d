-- Accelerometer readings of trusted customers.
-- uses: customer_trusted
SELECT lower(trim(user_email, ' ')) AS "user", timestamp_ms AS "timestamp", x, y, z
FROM accelerometer_landing
WHERE lower(trim(user_email, ' ')) IN (SELECT lower(trim(email, ' ')) FROM customer_trusted)
