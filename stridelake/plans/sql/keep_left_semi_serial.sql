-- Readings of all trusted customers' step trainers.
-- uses: customer_trusted
SELECT sensorreadingtime, lower(trim(s.serialnumber, ' ')) AS serialnumber, distancefromobject
FROM step_trainer_landing s
SEMI JOIN customer_trusted c ON lower(trim(s.serialnumber, ' ')) = lower(trim(c.serialnumber, ' '))
