-- Each person's periods with and without research consent.
-- uses: customer_versions
WITH states AS (
    SELECT lower(trim(email, ' ')) AS person, lastupdatedate,
           bool_and(coalesce(sharewithresearchasofdate > 0, false)) AS consenting
    FROM customer_versions
    WHERE person <> '' AND lastupdatedate IS NOT NULL
    GROUP BY ALL),
changes AS (
    SELECT * FROM states
    QUALIFY consenting IS DISTINCT FROM lag(consenting) OVER (PARTITION BY person ORDER BY lastupdatedate))
SELECT person AS email, lastupdatedate AS valid_from,
       lead(lastupdatedate) OVER (PARTITION BY person ORDER BY lastupdatedate) AS valid_to, consenting
FROM changes
