-- Each zone's rows before and after those of withdrawn people and their devices are deleted.
-- uses: customer_versions, machine_learning_curated
WITH withdrawn AS (
    SELECT lower(trim(email, ' ')) AS person
    FROM customer_versions
    QUALIFY is_update AND NOT coalesce(sharewithresearchasofdate > 0, false)
        AND lastupdatedate IS NOT DISTINCT FROM max(lastupdatedate) OVER (PARTITION BY person)),
devices AS (SELECT serialnumber FROM device_owners WHERE email IN (FROM withdrawn)),
counts AS (
    SELECT 'customer_trusted' AS zone_name, count(*) AS rows_before,
           count(*) FILTER (lower(trim(email, ' ')) IN (FROM withdrawn)) AS rows_deleted
    FROM customer_trusted
    UNION ALL
    SELECT 'accelerometer_trusted', count(*), count(*) FILTER ("user" IN (FROM withdrawn)) FROM accelerometer_trusted
    UNION ALL
    SELECT 'customer_curated', count(*), count(*) FILTER (email IN (FROM withdrawn)) FROM customer_curated
    UNION ALL
    SELECT 'step_trainer_trusted', count(*), count(*) FILTER (serialnumber IN (FROM devices)) FROM step_trainer_trusted
    UNION ALL
    SELECT 'machine_learning_curated', count(*),
           count(*) FILTER (join_email IN (FROM withdrawn) OR serialnumber IN (FROM devices))
    FROM machine_learning_curated)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
