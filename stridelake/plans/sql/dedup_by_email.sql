-- The consenting record that wins each normalised email.
-- uses: consent_filter
SELECT *
FROM (SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM consent_filter)
QUALIFY row_number() OVER (
    PARTITION BY email
    ORDER BY sharewithresearchasofdate DESC, lastupdatedate DESC NULLS LAST, serialnumber NULLS LAST,
             customername NULLS FIRST, phone NULLS FIRST, birthday NULLS FIRST,
             registrationdate NULLS FIRST, sharewithpublicasofdate NULLS FIRST) = 1
