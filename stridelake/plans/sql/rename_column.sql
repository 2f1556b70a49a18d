-- The accelerometer landing table under the feed's field names.
SELECT user_email AS "user", timestamp_ms AS "timestamp", x, y, z, landed_at FROM accelerometer_landing
