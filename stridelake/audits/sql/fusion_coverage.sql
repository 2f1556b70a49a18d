-- Each trusted device's readings, by whether they fuse.
-- uses: step_trainer_trusted
SELECT serialnumber, count(*) AS readings, count(*) FILTER (fate = 'matched') AS matched,
       count(*) FILTER (fate = 'no_partner') AS no_partner, count(*) FILTER (fate = 'bad_time') AS bad_time
FROM (SELECT serialnumber,
             CASE WHEN trim(sensorreadingtime, ' ') IN (SELECT CAST("timestamp" AS VARCHAR) FROM accelerometer_trusted)
                      THEN 'matched'
                  WHEN regexp_full_match(sensorreadingtime, ' *[1-9][0-9]{0,17} *') THEN 'no_partner'
                  ELSE 'bad_time' END AS fate
      FROM step_trainer_trusted)
GROUP BY serialnumber
