-- Serial numbers that several people claim.
SELECT device AS serialnumber, emails, consenting_emails, spellings, coalesce(readings, 0) AS step_readings
FROM (SELECT device, count(DISTINCT person) AS emails,
             count(DISTINCT person) FILTER (sharewithresearchasofdate > 0) AS consenting_emails,
             count(DISTINCT serialnumber) AS spellings
      FROM (SELECT *, lower(trim(email, ' ')) AS person, lower(trim(serialnumber, ' ')) AS device FROM customer_landing)
      WHERE person <> '' AND device <> ''
      GROUP BY device)
LEFT JOIN (SELECT lower(trim(serialnumber, ' ')) AS device, count(*) AS readings FROM step_trainer_landing GROUP BY ALL)
    USING (device)
WHERE emails > 1
