-- Fused readings that consent covers, under pseudonyms and with relative times.
-- uses: fusion_by_owner, consent_periods
SELECT sha256('example-study:' || join_email) AS participant_id,
       reading_ms - min(reading_ms) OVER (PARTITION BY join_email) AS elapsed_ms,
       distancefromobject, accel_x, accel_y, accel_z
FROM fusion_by_owner f
JOIN consent_periods p
    ON p.email = f.join_email AND p.valid_from <= f.reading_ms AND (f.reading_ms < p.valid_to OR p.valid_to IS NULL)
WHERE p.consenting AND join_email IN (SELECT email FROM consent_periods WHERE consenting AND valid_to IS NULL)
