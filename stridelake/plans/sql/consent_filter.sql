-- Customer records with research consent.
SELECT * EXCLUDE (landed_at) FROM customer_landing WHERE sharewithresearchasofdate > 0
