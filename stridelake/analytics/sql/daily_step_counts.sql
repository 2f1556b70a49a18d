-- Steps per user and day, and over the last seven days.
-- uses: accelerometer_clean
WITH rises AS (
    SELECT *, high AND NOT lag(high) OVER w AND "timestamp" - lag("timestamp") OVER w <= 1000 AS is_step
    FROM (SELECT *, x * x + y * y + z * z > 1.35 AS high FROM accelerometer_clean)
    WINDOW w AS (PARTITION BY "user" ORDER BY "timestamp")),
days AS (
    SELECT "user", CAST(epoch_ms("timestamp") AS DATE) AS reading_date, count(*) AS readings,
           count(*) FILTER (is_step) AS steps
    FROM rises
    GROUP BY ALL)
SELECT *, CAST(sum(steps) OVER (
    PARTITION BY "user" ORDER BY reading_date RANGE INTERVAL 6 DAYS PRECEDING) AS BIGINT) AS steps_7d
FROM days
