-- Every pair of trusted readings, one of each sensor, whose times are equal as text.
-- uses: customer_curated, step_trainer_trusted, accelerometer_trusted
SELECT trim(s.sensorreadingtime, ' ') AS sensorreadingtime, s.serialnumber, s.distancefromobject,
       a."user" AS join_email, CAST(a."timestamp" AS VARCHAR) AS "timestamp",
       a.x AS accel_x, a.y AS accel_y, a.z AS accel_z
FROM step_trainer_trusted s
JOIN accelerometer_trusted a ON trim(s.sensorreadingtime, ' ') = CAST(a."timestamp" AS VARCHAR)
WHERE a."user" IN (SELECT email FROM customer_curated)
