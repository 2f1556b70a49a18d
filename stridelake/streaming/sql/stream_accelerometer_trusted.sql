-- The trusted accelerometer readings once all have arrived.
-- uses: accelerometer_trusted
SELECT * FROM accelerometer_trusted
