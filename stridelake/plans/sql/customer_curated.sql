-- Trusted customers who have readings, one per normalised email.
-- uses: customer_trusted, accelerometer_trusted
SELECT *
FROM (SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM customer_trusted)
WHERE email IN (SELECT "user" FROM accelerometer_trusted)
QUALIFY row_number() OVER (
    PARTITION BY email
    ORDER BY sharewithresearchasofdate DESC, lastupdatedate DESC NULLS LAST, serialnumber NULLS LAST) = 1
