-- Step trainer readings outside the trusted zone, by device and reason.
-- uses: device_owners
SELECT device AS serialnumber,
       CASE WHEN device IS NULL THEN 'no_serial'
            WHEN device IN (SELECT lower(trim(t.serialnumber, ' ')) FROM customer_trusted t
                            WHERE lower(trim(t.email, ' ')) IN (SELECT email FROM customer_curated))
                THEN 'second_device'
            WHEN device IN (SELECT lower(trim(t.serialnumber, ' ')) FROM customer_trusted t)
                THEN 'owner_without_readings'
            WHEN device IN (SELECT lower(trim(c.serialnumber, ' ')) FROM customer_landing c) THEN 'no_consent'
            ELSE 'unregistered' END AS reason,
       row_count
FROM (SELECT lower(trim(serialnumber, ' ')) AS device, count(*) AS row_count FROM step_trainer_landing GROUP BY ALL)
ANTI JOIN device_owners o ON device = o.serialnumber
