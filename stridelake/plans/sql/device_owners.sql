-- Every curated person with their normalised serial number.
-- uses: customer_curated
SELECT email, lower(trim(serialnumber, ' ')) AS serialnumber FROM customer_curated
