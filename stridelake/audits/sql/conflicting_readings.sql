-- The users and devices that delivered different measurements for one time.
SELECT feed, key_value, count(*) AS instants,
       count(*) FILTER (deliveries > 1) AS repeated_instants,
       count(*) FILTER (versions > 1) AS conflicting_instants
FROM (SELECT 'accelerometer' AS feed, lower(trim(user_email, ' ')) AS key_value,
             CAST(timestamp_ms AS VARCHAR) AS taken, count(*) AS deliveries, count(DISTINCT [x, y, z]) AS versions
      FROM accelerometer_landing GROUP BY ALL
      UNION ALL
      SELECT 'step_trainer', lower(trim(serialnumber, ' ')), trim(sensorreadingtime, ' '), count(*),
             count(DISTINCT [distancefromobject])
      FROM step_trainer_landing GROUP BY ALL)
WHERE key_value <> '' AND taken IS NOT NULL
GROUP BY feed, key_value
HAVING conflicting_instants > 0
