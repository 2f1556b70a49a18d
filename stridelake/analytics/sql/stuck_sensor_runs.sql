-- Runs of ten or more consecutive readings of one distance.
-- uses: step_trainer_clean
SELECT serialnumber, min(reading_ms) AS start_ms, max(reading_ms) AS end_ms, count(*) AS readings, distancefromobject
FROM (SELECT *, row_number() OVER (PARTITION BY serialnumber ORDER BY reading_ms)
                - row_number() OVER (PARTITION BY serialnumber, distancefromobject ORDER BY reading_ms) AS run
      FROM step_trainer_clean)
GROUP BY serialnumber, distancefromobject, run
HAVING count(*) >= 10
