-- Customer records with calendar dates.
SELECT customername, email, phone,
       CASE WHEN regexp_full_match(birthday, '(19|20)\d\d-\d\d-\d\d') THEN TRY_CAST(birthday AS DATE) END AS birthday,
       serialnumber, days[1] AS registrationdate, days[2] AS lastupdatedate,
       days[3] AS sharewithresearchasofdate, days[4] AS sharewithpublicasofdate
FROM (SELECT *, [CAST(epoch_ms(CASE WHEN ms > 0 AND ms < 4102444800000 THEN ms END) AS DATE)
                 FOR ms IN [registrationdate, lastupdatedate, sharewithresearchasofdate, sharewithpublicasofdate]] AS days
      FROM customer_landing)
