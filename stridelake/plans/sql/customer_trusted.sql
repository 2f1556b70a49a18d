-- Consenting customers, one per exact serial number.
SELECT * EXCLUDE (landed_at)
FROM customer_landing
WHERE sharewithresearchasofdate > 0
QUALIFY row_number() OVER (
    PARTITION BY serialnumber
    ORDER BY sharewithresearchasofdate DESC, lastupdatedate DESC NULLS LAST, email NULLS LAST,
             customername NULLS FIRST, phone NULLS FIRST, birthday NULLS FIRST,
             registrationdate NULLS FIRST, sharewithpublicasofdate NULLS FIRST) = 1
