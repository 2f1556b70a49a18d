-- Instants by their number of trusted readings on each side.
-- uses: step_trainer_trusted
SELECT *, accel_rows * step_rows * instants AS output_rows
FROM (SELECT coalesce(a.n, 0) AS accel_rows, coalesce(s.n, 0) AS step_rows, count(*) AS instants
      FROM (SELECT CAST("timestamp" AS VARCHAR) AS instant, count(*) AS n
            FROM accelerometer_trusted WHERE instant IS NOT NULL GROUP BY ALL) a
      FULL JOIN (SELECT trim(sensorreadingtime, ' ') AS instant, count(*) AS n
                 FROM step_trainer_trusted WHERE instant IS NOT NULL GROUP BY ALL) s USING (instant)
      GROUP BY ALL)
