-- Trusted readings taken since their user's earliest trusted consent.
-- uses: accelerometer_trusted
SELECT a.*, c.consent_from
FROM accelerometer_trusted a
JOIN (SELECT lower(trim(email, ' ')) AS person, min(sharewithresearchasofdate) AS consent_from
      FROM customer_trusted GROUP BY ALL) c
    ON c.person = a."user" AND a."timestamp" >= c.consent_from
