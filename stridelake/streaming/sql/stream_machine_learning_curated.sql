-- The pairs of trusted readings that both landed within a day of their time.
-- uses: step_trainer_arrivals, accelerometer_arrivals
SELECT trim(s.sensorreadingtime, ' ') AS sensorreadingtime, s.serialnumber, s.distancefromobject,
       a."user" AS join_email, CAST(a."timestamp" AS VARCHAR) AS "timestamp",
       a.x AS accel_x, a.y AS accel_y, a.z AS accel_z
FROM step_trainer_arrivals s
JOIN accelerometer_arrivals a ON trim(s.sensorreadingtime, ' ') = CAST(a."timestamp" AS VARCHAR)
WHERE a."timestamp" >= 0
  AND a."timestamp" BETWEEN epoch_us(a.landed_at) // 1000 - 86400000 AND epoch_us(a.landed_at) // 1000
  AND a."timestamp" BETWEEN epoch_us(s.landed_at) // 1000 - 86400000 AND epoch_us(s.landed_at) // 1000
