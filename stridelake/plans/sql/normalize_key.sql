-- Accelerometer readings with their normalised user.
SELECT lower(trim(user_email, ' ')) AS "user", timestamp_ms AS "timestamp", x, y, z FROM accelerometer_landing
