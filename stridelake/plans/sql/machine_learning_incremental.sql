-- The table for machine learning, with the delivery that completed each pair.
-- uses: step_trainer_arrivals, accelerometer_arrivals
SELECT trim(s.sensorreadingtime, ' ') AS sensorreadingtime, s.serialnumber, s.distancefromobject,
       a."user" AS join_email, CAST(a."timestamp" AS VARCHAR) AS "timestamp",
       a.x AS accel_x, a.y AS accel_y, a.z AS accel_z, greatest(s.delivery, a.delivery) AS delivery
FROM step_trainer_arrivals s
JOIN accelerometer_arrivals a ON trim(s.sensorreadingtime, ' ') = CAST(a."timestamp" AS VARCHAR)
