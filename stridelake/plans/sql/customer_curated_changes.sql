-- The differences between the curated customers without and with the updates.
-- uses: customer_curated, customer_trusted_updated
WITH updated AS (
    SELECT *
    FROM (SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM customer_trusted_updated)
    WHERE email IN (SELECT lower(trim(user_email, ' ')) FROM accelerometer_landing)
    QUALIFY row_number() OVER (
        PARTITION BY email
        ORDER BY sharewithresearchasofdate DESC, lastupdatedate DESC NULLS LAST, serialnumber NULLS LAST) = 1)
SELECT coalesce(o.email, n.email) AS email,
       CASE WHEN o.email IS NULL THEN 'added' WHEN n.email IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.serialnumber AS old_serialnumber, n.serialnumber AS new_serialnumber,
       o.lastupdatedate AS old_updated, n.lastupdatedate AS new_updated,
       o.sharewithresearchasofdate AS old_consent, n.sharewithresearchasofdate AS new_consent
FROM customer_curated o FULL JOIN updated n ON o.email = n.email
WHERE old_serialnumber IS DISTINCT FROM new_serialnumber OR old_updated IS DISTINCT FROM new_updated
   OR old_consent IS DISTINCT FROM new_consent
