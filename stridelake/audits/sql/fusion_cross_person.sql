-- Fused rows that pair a person with a device that isn't theirs.
-- uses: machine_learning_curated
SELECT m.join_email, m.serialnumber, o.serialnumber AS own_serialnumber, count(*) AS row_count,
       count(DISTINCT m."timestamp") AS instants
FROM machine_learning_curated m JOIN device_owners o ON o.email = m.join_email
WHERE m.serialnumber IS DISTINCT FROM o.serialnumber
GROUP BY ALL
