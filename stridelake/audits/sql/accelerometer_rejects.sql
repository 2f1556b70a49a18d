-- Accelerometer readings outside the trusted zone, by user and reason.
-- uses: customer_trusted
SELECT person AS "user",
       CASE WHEN person IS NULL THEN 'no_user'
            WHEN person IN (SELECT lower(trim(email, ' ')) FROM customer_landing WHERE sharewithresearchasofdate > 0)
                THEN 'lost_serial'
            WHEN person IN (SELECT lower(trim(email, ' ')) FROM customer_landing) THEN 'no_consent'
            ELSE 'unknown_user' END AS reason,
       row_count
FROM (SELECT lower(trim(user_email, ' ')) AS person, count(*) AS row_count FROM accelerometer_landing GROUP BY ALL)
ANTI JOIN customer_trusted t ON person = lower(trim(t.email, ' '))
