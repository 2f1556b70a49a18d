-- Unregistered devices, with the user who shares the most of their instants.
-- uses: accelerometer_trusted
WITH times AS (
    SELECT DISTINCT lower(trim(s.serialnumber, ' ')) AS device, trim(sensorreadingtime, ' ') AS instant
    FROM step_trainer_landing s
    ANTI JOIN customer_landing c ON lower(trim(s.serialnumber, ' ')) = lower(trim(c.serialnumber, ' '))
    WHERE device <> ''),
pairs AS (
    SELECT device, "user", count(DISTINCT instant) AS shared
    FROM times JOIN accelerometer_trusted ON instant = CAST("timestamp" AS VARCHAR)
    WHERE "user" <> ''
    GROUP BY ALL
    HAVING shared >= 5),
choices AS (
    SELECT device, count(*) AS candidates, first("user" ORDER BY shared DESC, "user") AS likely_user,
           max(shared) AS shared_instants
    FROM pairs
    GROUP BY device)
SELECT device AS serialnumber, instants, coalesce(candidates, 0) AS candidates, likely_user, shared_instants
FROM (SELECT device, count(instant) AS instants FROM times GROUP BY device) LEFT JOIN choices USING (device)
