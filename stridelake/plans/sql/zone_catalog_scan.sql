-- The columns, rows and distinct rows of every zone.
-- uses: machine_learning_curated
SELECT 'customer_trusted' AS table_name,
       'customername,email,phone,birthday,serialnumber,registrationdate,lastupdatedate,'
       || 'sharewithresearchasofdate,sharewithpublicasofdate' AS column_names,
       count(*) AS row_count, count(DISTINCT r) AS distinct_rows
FROM customer_trusted r
UNION ALL
SELECT 'accelerometer_trusted', 'user,timestamp,x,y,z', count(*), count(DISTINCT r) FROM accelerometer_trusted r
UNION ALL
SELECT 'customer_curated',
       'customername,email,phone,birthday,serialnumber,registrationdate,lastupdatedate,'
       || 'sharewithresearchasofdate,sharewithpublicasofdate',
       count(*), count(DISTINCT r)
FROM customer_curated r
UNION ALL
SELECT 'step_trainer_trusted', 'sensorreadingtime,serialnumber,distancefromobject', count(*), count(DISTINCT r)
FROM step_trainer_trusted r
UNION ALL
SELECT 'machine_learning_curated',
       'sensorreadingtime,serialnumber,distancefromobject,join_email,timestamp,accel_x,accel_y,accel_z',
       count(*), count(DISTINCT r)
FROM machine_learning_curated r
