-- Each person's sessions, with what both sensors measured in them.
-- uses: step_trainer_by_owner, accelerometer_clean
WITH gaps AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") AS gap
    FROM accelerometer_clean),
numbered AS (SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY "user" ORDER BY "timestamp") AS n FROM gaps),
sessions AS (
    SELECT "user", min("timestamp") AS start_ms, max("timestamp") AS end_ms, count(*) AS readings,
           max(sqrt(x * x + y * y + z * z)) AS peak_magnitude
    FROM numbered
    GROUP BY "user", n)
SELECT e.*, count(s.reading_ms) AS trainer_readings, min(s.distancefromobject) AS min_distance
FROM sessions e
LEFT JOIN step_trainer_by_owner s ON s.join_email = e."user" AND s.reading_ms BETWEEN e.start_ms AND e.end_ms
GROUP BY ALL
