-- The declared columns of the landing tables, with their rows and non-null values.
SELECT 'customer_landing' AS table_name,
       unnest(['customername', 'email', 'phone', 'birthday', 'serialnumber', 'registrationdate', 'lastupdatedate',
               'sharewithresearchasofdate', 'sharewithpublicasofdate']) AS column_name,
       unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS ordinal,
       unnest(repeat(['string'], 5) || repeat(['bigint'], 4)) AS data_type,
       count(*) AS row_count,
       unnest([count(customername), count(email), count(phone), count(birthday), count(serialnumber),
               count(registrationdate), count(lastupdatedate), count(sharewithresearchasofdate),
               count(sharewithpublicasofdate)]) AS filled_count
FROM customer_landing
UNION ALL
SELECT 'accelerometer_landing', unnest(['user', 'timestamp', 'x', 'y', 'z']), unnest([1, 2, 3, 4, 5]),
       unnest(['string', 'bigint', 'double', 'double', 'double']), count(*),
       unnest([count(user_email), count(timestamp_ms), count(x), count(y), count(z)])
FROM accelerometer_landing
UNION ALL
SELECT 'step_trainer_landing', unnest(['sensorreadingtime', 'serialnumber', 'distancefromobject']), unnest([1, 2, 3]),
       unnest(['string', 'string', 'double']), count(*),
       unnest([count(sensorreadingtime), count(serialnumber), count(distancefromobject)])
FROM step_trainer_landing
