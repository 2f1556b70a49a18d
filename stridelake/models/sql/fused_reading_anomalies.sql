-- Fused readings with a squared Mahalanobis distance above 16.
-- uses: fusion_by_owner
WITH centred AS (
    SELECT *, magnitude - avg(magnitude) OVER () AS m, distancefromobject - avg(distancefromobject) OVER () AS d,
           var_pop(magnitude) OVER () AS mm, var_pop(distancefromobject) OVER () AS dd,
           covar_pop(magnitude, distancefromobject) OVER () AS md
    FROM (SELECT *, sqrt(accel_x * accel_x + accel_y * accel_y + accel_z * accel_z) AS magnitude FROM fusion_by_owner))
SELECT join_email, reading_ms, serialnumber, magnitude, distancefromobject,
       (m * m * dd - 2 * m * d * md + d * d * mm) / (mm * dd - md * md) AS score
FROM centred
WHERE mm > 0 AND dd > 0 AND md * md <= 0.999999 * mm * dd AND score > 16
