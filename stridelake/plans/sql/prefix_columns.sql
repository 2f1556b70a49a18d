-- Accelerometer readings with prefixed measurements.
-- uses: normalize_key
SELECT "user", "timestamp", x AS accel_x, y AS accel_y, z AS accel_z FROM normalize_key
