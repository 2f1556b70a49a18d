-- Clean readings of one person's trainer and phone at one instant.
-- uses: step_trainer_by_owner, accelerometer_clean
SELECT s.*, a.x AS accel_x, a.y AS accel_y, a.z AS accel_z
FROM step_trainer_by_owner s JOIN accelerometer_clean a ON a."user" = s.join_email AND a."timestamp" = s.reading_ms
