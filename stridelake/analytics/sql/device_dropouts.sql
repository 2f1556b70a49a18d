-- Per device and day, the short silences between clean readings and how many readings they swallowed.
-- uses: step_trainer_clean
SELECT serialnumber, CAST(epoch_ms(reading_ms) AS DATE) AS reading_date, count(*) AS readings,
       count(*) FILTER (missed > 0) AS dropouts, CAST(sum(missed) AS BIGINT) AS lost_readings,
       lost_readings / (readings + lost_readings) AS loss_rate
FROM (SELECT *, reading_ms - lag(reading_ms) OVER (PARTITION BY serialnumber ORDER BY reading_ms) AS pause,
             CASE WHEN pause BETWEEN 600 AND 10000 THEN round(pause / 400) - 1 ELSE 0 END AS missed
      FROM step_trainer_clean)
GROUP BY serialnumber, reading_date
