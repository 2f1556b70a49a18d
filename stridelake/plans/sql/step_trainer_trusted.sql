-- Step trainer readings of curated customers' devices.
-- uses: device_owners
SELECT sensorreadingtime, lower(trim(s.serialnumber, ' ')) AS serialnumber, distancefromobject
FROM step_trainer_landing s
WHERE lower(trim(s.serialnumber, ' ')) IN (SELECT serialnumber FROM device_owners)
