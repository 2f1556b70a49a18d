-- Every trusted person's number of rows in each zone.
-- uses: machine_learning_curated
SELECT person AS email, records AS customer_trusted,
       (SELECT count(*) FROM accelerometer_trusted a WHERE a."user" = person) AS accelerometer_trusted,
       (SELECT count(*) FROM customer_curated c WHERE c.email = person) AS customer_curated,
       (SELECT count(*) FROM step_trainer_trusted JOIN device_owners o USING (serialnumber)
        WHERE o.email = person) AS step_trainer_trusted,
       (SELECT count(*) FROM machine_learning_curated m
        WHERE m.join_email = person
           OR m.serialnumber IN (SELECT serialnumber FROM device_owners o WHERE o.email = person)
       ) AS machine_learning_curated
FROM (SELECT lower(trim(email, ' ')) AS person, count(*) AS records FROM customer_trusted GROUP BY ALL)
WHERE person IS NOT NULL
