-- The consenting record that wins each serial number.
-- uses: customer_trusted
SELECT * FROM customer_trusted
