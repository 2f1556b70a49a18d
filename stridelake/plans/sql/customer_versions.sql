-- All customer records, landed and updated.
SELECT *, false AS is_update FROM customer_landing
UNION ALL
SELECT *, true FROM customer_updates
