-- The trusted zone after it is rebuilt with the updates: no row of the first build remains.
-- uses: customer_trusted_updated
SELECT * FROM customer_trusted_updated
