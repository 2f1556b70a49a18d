-- Valid trusted accelerometer readings, one per user and instant.
-- uses: accelerometer_trusted
SELECT *
FROM accelerometer_trusted
WHERE "user" <> '' AND "timestamp" >= 946684800000 AND "timestamp" < 4102444800000
  AND x BETWEEN -16 AND 16 AND y BETWEEN -16 AND 16 AND z BETWEEN -16 AND 16
QUALIFY row_number() OVER (PARTITION BY "user", "timestamp" ORDER BY x, y, z) = 1
