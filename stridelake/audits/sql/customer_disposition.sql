-- How far each person got through the customer zones.
-- uses: customer_curated
SELECT person AS email, records, consenting_records, coalesce(trusted, 0) AS trusted_records,
       CASE WHEN person IN (SELECT c.email FROM customer_curated c) THEN 'curated'
            WHEN trusted > 0 THEN 'no_readings'
            WHEN consenting_records > 0 THEN 'lost_serial' ELSE 'no_consent' END AS outcome
FROM (SELECT lower(trim(email, ' ')) AS person, count(*) AS records,
             count(*) FILTER (sharewithresearchasofdate > 0) AS consenting_records
      FROM customer_landing WHERE email IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT lower(trim(email, ' ')) AS person, count(*) AS trusted FROM customer_trusted GROUP BY ALL)
    USING (person)
