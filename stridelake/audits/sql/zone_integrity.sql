-- How many rows break each rule of the zones once the updates are merged into the trusted customers only.
-- uses: customer_trusted_upsert, machine_learning_curated
WITH people AS (SELECT lower(trim(email, ' ')) AS person FROM customer_trusted_upsert)
SELECT 'customer_trusted' AS zone_name, 'has_consent' AS rule, count(*) AS broken_rows
FROM customer_trusted_upsert WHERE (sharewithresearchasofdate > 0) IS NOT TRUE
UNION ALL
SELECT 'customer_trusted', 'one_per_serial', count(*) - count(DISTINCT [serialnumber]) FROM customer_trusted_upsert
UNION ALL
SELECT 'accelerometer_trusted', 'person_is_trusted', count(*)
FROM accelerometer_trusted ANTI JOIN people ON person = "user"
UNION ALL
SELECT 'customer_curated', 'one_per_email', count(*) - count(DISTINCT [email]) FROM customer_curated
UNION ALL
SELECT 'customer_curated', 'person_is_trusted', count(*) FROM customer_curated ANTI JOIN people ON person = email
UNION ALL
SELECT 'customer_curated', 'has_readings', count(*)
FROM customer_curated ANTI JOIN accelerometer_trusted ON "user" = email
UNION ALL
SELECT 'step_trainer_trusted', 'device_is_curated', count(*)
FROM step_trainer_trusted ANTI JOIN device_owners USING (serialnumber)
UNION ALL
SELECT 'machine_learning_curated', 'person_is_trusted', count(*)
FROM machine_learning_curated ANTI JOIN people ON person = join_email
UNION ALL
SELECT 'machine_learning_curated', 'device_is_curated', count(*)
FROM machine_learning_curated ANTI JOIN device_owners USING (serialnumber)
