-- Valid trusted readings per user and minute, repeats included.
-- uses: accelerometer_trusted
SELECT "user", "timestamp" // 60000 * 60000 AS minute_start_ms, count(*) AS readings,
       avg(sqrt(x * x + y * y + z * z)) AS mean_magnitude, max(sqrt(x * x + y * y + z * z)) AS peak_magnitude
FROM accelerometer_trusted
WHERE "user" <> '' AND "timestamp" >= 946684800000 AND "timestamp" < 4102444800000
  AND x BETWEEN -16 AND 16 AND y BETWEEN -16 AND 16 AND z BETWEEN -16 AND 16
GROUP BY ALL
