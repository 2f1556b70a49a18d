-- Each device's distances after outliers are removed until none is left.
-- uses: step_trainer_clean
WITH RECURSIVE remaining (serialnumber, distance, passes) AS (
    SELECT serialnumber, distancefromobject, 0 FROM step_trainer_clean
    UNION ALL
    SELECT serialnumber, distance, passes + 1
    FROM (SELECT *, abs(distance - avg(distance) OVER w) > 3 * stddev_pop(distance) OVER w + 0.001 AS outlier
          FROM remaining
          WINDOW w AS (PARTITION BY serialnumber))
    QUALIFY bool_or(outlier) OVER (PARTITION BY serialnumber) AND NOT outlier)
SELECT serialnumber, max(count(*)) OVER (PARTITION BY serialnumber) AS readings, count(*) AS kept, passes AS rounds,
       avg(distance) AS baseline, min(distance) AS lowest, max(distance) AS highest
FROM remaining
GROUP BY serialnumber, passes
QUALIFY passes = max(passes) OVER (PARTITION BY serialnumber)
