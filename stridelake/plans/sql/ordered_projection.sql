-- Trusted readings of either sensor, unpaired, in the columns of the fused table.
-- uses: step_trainer_trusted, accelerometer_trusted
SELECT instant AS sensorreadingtime, serialnumber, distancefromobject, join_email, instant AS "timestamp",
       x AS accel_x, y AS accel_y, z AS accel_z
FROM (
    SELECT CAST("timestamp" AS VARCHAR) AS instant, "user" AS join_email, x, y, z FROM accelerometer_trusted
    UNION ALL BY NAME
    SELECT CASE WHEN CAST(TRY_CAST(written AS BIGINT) AS VARCHAR) = written THEN written END AS instant,
           serialnumber, distancefromobject
    FROM (SELECT *, trim(sensorreadingtime, ' ') AS written FROM step_trainer_trusted))
