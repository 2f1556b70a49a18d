-- Clean step trainer readings, once for each owner of the device.
-- uses: step_trainer_clean
SELECT o.email AS join_email, s.reading_ms, s.serialnumber, s.distancefromobject
FROM step_trainer_clean s JOIN device_owners o USING (serialnumber)
