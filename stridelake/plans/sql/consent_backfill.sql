-- The readings of people whom only the updates make trusted.
-- uses: customer_trusted, customer_trusted_updated
SELECT lower(trim(user_email, ' ')) AS "user", timestamp_ms AS "timestamp", x, y, z
FROM accelerometer_landing
WHERE lower(trim(user_email, ' ')) IN (
    SELECT lower(trim(email, ' ')) FROM customer_trusted_updated
    EXCEPT
    SELECT lower(trim(email, ' ')) FROM customer_trusted)
