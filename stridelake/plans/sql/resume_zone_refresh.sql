-- The zones after a refresh that stopped during the third and was resumed.
-- uses: machine_learning_curated
SELECT 'customer_trusted' AS zone_name, 1 AS finished_in_run, count(*) AS row_count FROM customer_trusted
UNION ALL SELECT 'accelerometer_trusted', 1, count(*) FROM accelerometer_trusted
UNION ALL SELECT 'customer_curated', 2, count(*) FROM customer_curated
UNION ALL SELECT 'step_trainer_trusted', 2, count(*) FROM step_trainer_trusted
UNION ALL SELECT 'machine_learning_curated', 2, count(*) FROM machine_learning_curated
