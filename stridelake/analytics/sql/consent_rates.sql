-- People who share now, per month of registration and overall.
WITH records AS (
    SELECT *, lower(trim(email, ' ')) AS person,
           lastupdatedate IS NOT DISTINCT FROM max(lastupdatedate) OVER (PARTITION BY person) AS latest
    FROM customer_landing
    WHERE person <> ''),
people AS (
    SELECT coalesce(strftime(epoch_ms(min(registrationdate)
               FILTER (registrationdate >= 946684800000 AND registrationdate < 4102444800000)), '%Y-%m'),
               'unknown') AS registered,
           bool_and(coalesce(sharewithresearchasofdate > 0, false)) FILTER (latest) AS research,
           bool_and(coalesce(sharewithpublicasofdate > 0, false)) FILTER (latest) AS openly
    FROM records
    GROUP BY person)
SELECT coalesce(registered, 'all') AS cohort, count(*) AS people, count(*) FILTER (research) AS research_people,
       count(*) FILTER (openly) AS public_people, count(*) FILTER (research AND openly) AS both_people,
       count(*) FILTER (research) / count(*) AS research_rate
FROM people
GROUP BY ROLLUP (registered)
HAVING count(*) > 0
