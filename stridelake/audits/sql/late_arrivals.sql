-- Sensor rows per day of arrival and delay.
WITH times AS (
    SELECT 'accelerometer' AS feed, landed_at, timestamp_ms AS ms FROM accelerometer_landing
    UNION ALL
    SELECT 'step_trainer', landed_at,
           CASE WHEN regexp_full_match(sensorreadingtime, ' *[0-9]{1,18} *')
                THEN TRY_CAST(sensorreadingtime AS BIGINT) END
    FROM step_trainer_landing)
SELECT feed, CAST(landed_at AS DATE) AS landed_date, count(*) FILTER (delay IS NULL) AS undated,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay BETWEEN 0 AND 600000) AS prompt,
       count(*) FILTER (delay > 600000 AND delay <= 86400000) AS late,
       count(*) FILTER (delay > 86400000) AS very_late, max(delay) AS max_delay_ms
FROM (SELECT *, epoch_ms(landed_at) - CASE WHEN ms >= 946684800000 AND ms < 4102444800000 THEN ms END AS delay
      FROM (SELECT * REPLACE (date_trunc('millisecond', landed_at) AS landed_at) FROM times))
GROUP BY ALL
