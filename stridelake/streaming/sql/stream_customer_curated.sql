-- The curated customers, with the number and arrival times of their readings.
-- uses: customer_curated, accelerometer_arrivals
SELECT email, serialnumber, sharewithresearchasofdate, count(*) AS readings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM customer_curated JOIN accelerometer_arrivals ON email = "user"
GROUP BY ALL
