-- Every landed file, and the earlier file that it is a copy of.
WITH files AS (
    SELECT feed, file_name, min(landed_at) AS landed_at, count(*) AS line_count,
           CAST(sum(strlen(raw_line)) AS BIGINT) AS byte_count, list(raw_line ORDER BY line_no) AS content
    FROM (SELECT 'customer' AS feed, * FROM customer_json
          UNION ALL SELECT 'accelerometer', * FROM accelerometer_json
          UNION ALL SELECT 'step_trainer', * FROM step_trainer_json)
    GROUP BY feed, file_name)
SELECT * EXCLUDE (content),
       nullif(first(file_name) OVER (PARTITION BY feed, content ORDER BY landed_at, file_name), file_name) AS copy_of
FROM files
