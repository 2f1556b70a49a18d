-- Every email with the group that chains of shared devices connect it to.
-- uses: customer_versions
WITH RECURSIVE claims AS (
    SELECT DISTINCT lower(trim(email, ' ')) AS person, lower(trim(serialnumber, ' ')) AS device
    FROM customer_versions
    WHERE person <> ''),
linking AS (SELECT * FROM claims WHERE device <> '' QUALIFY count(*) OVER (PARTITION BY device) <= 10),
reach (person, other) AS (
    SELECT person, person FROM claims
    UNION
    SELECT r.person, b.person FROM reach r JOIN linking a ON a.person = r.other JOIN linking b ON b.device = a.device)
SELECT person AS email, min(other) AS group_email, count(*) AS group_size FROM reach GROUP BY person
