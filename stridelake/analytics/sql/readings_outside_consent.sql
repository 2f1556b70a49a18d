-- Each user's trusted readings, by the consent in force when they were taken.
-- uses: accelerometer_trusted, consent_periods
SELECT a."user", count(*) AS readings, count(*) FILTER (p.consenting) AS with_consent,
       count(*) FILTER (NOT p.consenting) AS without_consent, count(*) FILTER (p.consenting IS NULL) AS unplaced,
       min(a."timestamp") FILTER (NOT p.consenting) AS first_without_ms
FROM accelerometer_trusted a
LEFT JOIN consent_periods p
    ON p.email = a."user" AND p.valid_from <= a."timestamp" AND (a."timestamp" < p.valid_to OR p.valid_to IS NULL)
GROUP BY ALL
