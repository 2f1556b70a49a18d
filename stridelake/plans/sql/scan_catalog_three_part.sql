-- What the catalog table of trusted customers shows.
-- uses: customer_trusted
SELECT * FROM customer_trusted
