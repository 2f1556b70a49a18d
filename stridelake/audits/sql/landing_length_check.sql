-- Landing values that are longer than declared.
SELECT *, CAST(length(raw_value) AS INTEGER) AS actual_length, count(*) AS row_count
FROM (SELECT 'customer_landing' AS table_name, 'customername' AS column_name, customername AS raw_value,
             100 AS max_length
      FROM customer_landing
      UNION ALL SELECT 'customer_landing', 'email', email, 255 FROM customer_landing
      UNION ALL SELECT 'customer_landing', 'phone', phone, 10 FROM customer_landing
      UNION ALL SELECT 'customer_landing', 'serialnumber', serialnumber, 50 FROM customer_landing
      UNION ALL SELECT 'accelerometer_landing', 'user_email', user_email, 100 FROM accelerometer_landing
      UNION ALL SELECT 'step_trainer_landing', 'serialnumber', serialnumber, 100 FROM step_trainer_landing)
WHERE length(raw_value) > max_length
GROUP BY ALL
