-- The trusted customers once all records have arrived.
-- uses: customer_trusted_updated
SELECT * FROM customer_trusted_updated
