-- Step trainer readings with their trimmed time, and the number that it is the plain form of.
SELECT *, CASE WHEN CAST(TRY_CAST(sensorreadingtime AS BIGINT) AS VARCHAR) = sensorreadingtime
               THEN TRY_CAST(sensorreadingtime AS BIGINT) END AS instant
FROM (SELECT trim(sensorreadingtime, ' ') AS sensorreadingtime, serialnumber, distancefromobject
      FROM step_trainer_landing)
