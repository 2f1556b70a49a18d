-- Distinct accelerometer readings, and how often each was delivered.
SELECT lower(trim(user_email, ' ')) AS "user", timestamp_ms AS "timestamp", x, y, z,
       count(*) AS copies, min(landed_at) AS first_landed_at
FROM accelerometer_landing
GROUP BY ALL
