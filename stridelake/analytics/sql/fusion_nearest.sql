-- Every trainer reading with its owner's nearest accelerometer reading within 200 ms.
-- uses: step_trainer_by_owner, accelerometer_clean
SELECT s.*, a."timestamp" AS accel_ms, a.x AS accel_x, a.y AS accel_y, a.z AS accel_z
FROM step_trainer_by_owner s
LEFT JOIN accelerometer_clean a
    ON a."user" = s.join_email AND a."timestamp" BETWEEN s.reading_ms - 200 AND s.reading_ms + 200
QUALIFY row_number() OVER (
    PARTITION BY s.join_email, s.reading_ms ORDER BY abs(a."timestamp" - s.reading_ms), a."timestamp") = 1
