-- The counts that the zone jobs report.
-- uses: machine_learning_curated
SELECT 'customer_trusted' AS zone_name, 'landing_rows' AS metric, count(*) AS amount FROM customer_landing
UNION ALL
SELECT 'customer_trusted', 'consenting_rows', count(*) FROM customer_landing WHERE sharewithresearchasofdate > 0
UNION ALL SELECT 'customer_trusted', 'zone_rows', count(*) FROM customer_trusted
UNION ALL SELECT 'accelerometer_trusted', 'landing_rows', count(*) FROM accelerometer_landing
UNION ALL
SELECT 'accelerometer_trusted', 'trusted_emails', count(*)
FROM (SELECT DISTINCT lower(trim(email, ' ')) FROM customer_trusted)
UNION ALL SELECT 'accelerometer_trusted', 'zone_rows', count(*) FROM accelerometer_trusted
UNION ALL SELECT 'customer_curated', 'zone_rows', count(*) FROM customer_curated
UNION ALL SELECT 'step_trainer_trusted', 'landing_rows', count(*) FROM step_trainer_landing
UNION ALL SELECT 'step_trainer_trusted', 'zone_rows', count(*) FROM step_trainer_trusted
UNION ALL SELECT 'machine_learning_curated', 'zone_rows', count(*) FROM machine_learning_curated
