-- The trusted customers after the updates are merged in.
-- uses: customer_trusted
WITH latest AS (
    SELECT * EXCLUDE (landed_at)
    FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY serialnumber
        ORDER BY lastupdatedate DESC NULLS LAST, sharewithresearchasofdate NULLS FIRST, email NULLS LAST,
                 customername NULLS FIRST, phone NULLS FIRST, birthday NULLS FIRST,
                 registrationdate NULLS FIRST, sharewithpublicasofdate NULLS FIRST) = 1),
newer AS (
    SELECT u.*
    FROM latest u JOIN customer_trusted t ON u.serialnumber IS NOT DISTINCT FROM t.serialnumber
    WHERE u.lastupdatedate > t.lastupdatedate OR (u.lastupdatedate IS NOT NULL AND t.lastupdatedate IS NULL))
SELECT t.*, 'kept' AS merge_action
FROM customer_trusted t ANTI JOIN newer n ON n.serialnumber IS NOT DISTINCT FROM t.serialnumber
UNION ALL
SELECT *, 'updated' FROM newer WHERE sharewithresearchasofdate > 0
UNION ALL
SELECT u.*, 'inserted'
FROM latest u ANTI JOIN customer_trusted t ON u.serialnumber IS NOT DISTINCT FROM t.serialnumber
WHERE u.sharewithresearchasofdate > 0
