-- Trusted accelerometer readings, with when and in which delivery they landed.
-- uses: customer_trusted
SELECT lower(trim(user_email, ' ')) AS "user", timestamp_ms AS "timestamp", x, y, z, landed_at,
       CASE WHEN landed_at < TIMESTAMP '2024-03-04' THEN 1
            WHEN landed_at < TIMESTAMP '2024-03-25' THEN 2 ELSE 3 END AS delivery
FROM accelerometer_landing
WHERE lower(trim(user_email, ' ')) IN (SELECT lower(trim(email, ' ')) FROM customer_trusted)
