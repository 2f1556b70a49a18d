-- The rows and distinct rows of every zone, built first without and then with the newer customer records.
-- uses: zone_catalog_scan, customer_trusted_updated
WITH motion AS (
    SELECT lower(trim(user_email, ' ')) AS person, timestamp_ms, x, y, z
    FROM accelerometer_landing
    WHERE lower(trim(user_email, ' ')) IN (SELECT lower(trim(email, ' ')) FROM customer_trusted_updated)),
curated AS (
    SELECT *
    FROM (SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM customer_trusted_updated)
    WHERE email IN (SELECT person FROM motion)
    QUALIFY row_number() OVER (
        PARTITION BY email
        ORDER BY sharewithresearchasofdate DESC, lastupdatedate DESC NULLS LAST, serialnumber NULLS LAST) = 1),
steps AS (
    SELECT sensorreadingtime, lower(trim(serialnumber, ' ')) AS device, distancefromobject
    FROM step_trainer_landing
    WHERE lower(trim(serialnumber, ' ')) IN (SELECT lower(trim(serialnumber, ' ')) FROM curated)),
fused AS (
    SELECT device, distancefromobject, motion.*
    FROM steps JOIN motion ON trim(sensorreadingtime, ' ') = CAST(timestamp_ms AS VARCHAR))
SELECT 1 AS run_no, table_name AS zone_name, row_count, distinct_rows FROM zone_catalog_scan
UNION ALL
SELECT 2, 'customer_trusted', count(*), count(DISTINCT r) FROM customer_trusted_updated r
UNION ALL
SELECT 2, 'accelerometer_trusted', count(*), count(DISTINCT r) FROM motion r
UNION ALL
SELECT 2, 'customer_curated', count(*), count(DISTINCT r) FROM curated r
UNION ALL
SELECT 2, 'step_trainer_trusted', count(*), count(DISTINCT r) FROM steps r
UNION ALL
SELECT 2, 'machine_learning_curated', count(*), count(DISTINCT r) FROM fused r
