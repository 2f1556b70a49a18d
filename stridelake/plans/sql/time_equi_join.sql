-- Trusted readings of both sensors, paired by time.
-- uses: machine_learning_curated
SELECT * FROM machine_learning_curated
