-- Nulls, blanks, distinct values and ranges of every landing column.
WITH tables AS (
    SELECT 'customer_landing' AS table_name, * EXCLUDE (landed_at) FROM customer_landing
    UNION ALL BY NAME SELECT 'accelerometer_landing' AS table_name, * EXCLUDE (landed_at) FROM accelerometer_landing
    UNION ALL BY NAME SELECT 'step_trainer_landing' AS table_name, * EXCLUDE (landed_at) FROM step_trainer_landing),
declared AS (
    SELECT 'customer_landing' AS table_name, count(*) AS row_count,
           unnest(['customername', 'email', 'phone', 'birthday', 'serialnumber', 'registrationdate', 'lastupdatedate',
                   'sharewithresearchasofdate', 'sharewithpublicasofdate']) AS column_name
    FROM customer_landing
    UNION ALL
    SELECT 'accelerometer_landing', count(*), unnest(['user_email', 'timestamp_ms', 'x', 'y', 'z'])
    FROM accelerometer_landing
    UNION ALL
    SELECT 'step_trainer_landing', count(*), unnest(['sensorreadingtime', 'serialnumber', 'distancefromobject'])
    FROM step_trainer_landing),
cells AS (
    SELECT table_name, column_name, written
    FROM tables UNPIVOT (written FOR column_name IN (
        customername, email, phone, birthday, serialnumber, user_email, sensorreadingtime))
    UNION ALL BY NAME
    SELECT table_name, column_name, whole
    FROM tables UNPIVOT (whole FOR column_name IN (
        registrationdate, lastupdatedate, sharewithresearchasofdate, sharewithpublicasofdate, timestamp_ms))
    UNION ALL BY NAME
    SELECT table_name, column_name, measured
    FROM tables UNPIVOT (measured FOR column_name IN (x, y, z, distancefromobject)))
SELECT table_name, column_name, row_count,
       row_count - count(written) - count(whole) - count(measured) AS null_count,
       count(*) FILTER (trim(written, ' ') = '') AS blank_count,
       count(DISTINCT written) + count(DISTINCT whole) + count(DISTINCT measured) AS distinct_count,
       CAST(max(length(written)) AS INTEGER) AS max_length,
       coalesce(CAST(min(whole) AS DOUBLE), min(measured) FILTER (isfinite(measured))) AS min_number,
       coalesce(CAST(max(whole) AS DOUBLE), max(measured) FILTER (isfinite(measured))) AS max_number
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
