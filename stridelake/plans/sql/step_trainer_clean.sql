-- Valid trusted step trainer readings, one per device and instant.
-- uses: step_trainer_trusted
SELECT serialnumber, reading_ms, min(distancefromobject) AS distancefromobject
FROM (SELECT *, trim(sensorreadingtime, ' ') AS written,
             CASE WHEN regexp_full_match(written, '[0-9]{1,18}') THEN TRY_CAST(written AS BIGINT)
                  WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}')
                      THEN epoch_ms(TRY_CAST(written AS TIMESTAMP)) END AS reading_ms
      FROM step_trainer_trusted)
WHERE serialnumber <> '' AND reading_ms >= 946684800000 AND reading_ms < 4102444800000
  AND distancefromobject BETWEEN 0 AND 4000
GROUP BY ALL
