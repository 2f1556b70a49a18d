-- Motion per user and overlapping ten-second window.
-- uses: accelerometer_clean
SELECT "user", "timestamp" // 5000 * 5000 - back AS window_start_ms, count(*) AS readings,
       avg(magnitude) AS mean_magnitude, min(magnitude) AS min_magnitude, max(magnitude) AS max_magnitude,
       median(magnitude) AS median_magnitude,
       sqrt(avg(x * x)) AS rms_x, sqrt(avg(y * y)) AS rms_y, sqrt(avg(z * z)) AS rms_z
FROM (SELECT *, sqrt(x * x + y * y + z * z) AS magnitude, unnest([0, 5000]) AS back FROM accelerometer_clean)
GROUP BY ALL
