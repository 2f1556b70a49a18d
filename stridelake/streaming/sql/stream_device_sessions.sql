-- The usage sessions of every step trainer.
WITH readings AS (
    SELECT lower(trim(serialnumber, ' ')) AS device, TRY_CAST(sensorreadingtime AS BIGINT) AS ms
    FROM step_trainer_landing
    WHERE device <> '' AND regexp_full_match(sensorreadingtime, ' *[0-9]{1,18} *')
      AND ms >= 946684800000 AND ms < 4102444800000),
gaps AS (SELECT *, ms - lag(ms) OVER (PARTITION BY device ORDER BY ms) AS gap FROM readings)
SELECT device AS serialnumber, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS readings
FROM (SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY device ORDER BY ms) AS n FROM gaps)
GROUP BY device, n
