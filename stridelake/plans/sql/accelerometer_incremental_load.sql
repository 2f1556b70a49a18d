-- Trusted readings and their users per reading day and delivery.
-- uses: accelerometer_arrivals
SELECT CASE WHEN "timestamp" >= 946684800000 AND "timestamp" < 4102444800000
            THEN DATE '1970-01-01' + CAST("timestamp" // 86400000 AS INTEGER) END AS reading_date,
       delivery, count(*) AS row_count, count(DISTINCT "user") AS user_count
FROM accelerometer_arrivals
GROUP BY ALL
