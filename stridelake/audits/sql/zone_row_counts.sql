-- Row and key counts from the feeds to the last zone.
-- uses: machine_learning_curated
SELECT 'customer_raw' AS metric, count(*) AS amount FROM customer_landing
UNION ALL SELECT 'customer_consenting', count(*) FROM customer_landing WHERE sharewithresearchasofdate > 0
UNION ALL SELECT 'customer_trusted', count(*) FROM customer_trusted
UNION ALL SELECT 'customer_trusted_emails', count(*) FROM (SELECT DISTINCT lower(trim(email, ' ')) FROM customer_trusted)
UNION ALL SELECT 'customer_curated', count(*) FROM customer_curated
UNION ALL SELECT 'accelerometer_raw', count(*) FROM accelerometer_landing
UNION ALL SELECT 'accelerometer_trusted', count(*) FROM accelerometer_trusted
UNION ALL SELECT 'step_trainer_raw', count(*) FROM step_trainer_landing
UNION ALL SELECT 'step_trainer_trusted', count(*) FROM step_trainer_trusted
UNION ALL SELECT 'machine_learning_curated', count(*) FROM machine_learning_curated
