-- Trusted step trainer readings, with when and in which delivery they landed.
-- uses: device_owners
SELECT sensorreadingtime, lower(trim(s.serialnumber, ' ')) AS serialnumber, distancefromobject, landed_at,
       CASE WHEN landed_at < TIMESTAMP '2024-03-04' THEN 1
            WHEN landed_at < TIMESTAMP '2024-03-25' THEN 2 ELSE 3 END AS delivery
FROM step_trainer_landing s
WHERE lower(trim(s.serialnumber, ' ')) IN (SELECT serialnumber FROM device_owners)
