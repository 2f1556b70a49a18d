-- Each owner's most frequent difference between trainer and phone times.
-- uses: step_trainer_by_owner, accelerometer_clean
SELECT *, CAST(sum(supporting_pairs) OVER (PARTITION BY email) AS BIGINT) AS all_pairs
FROM (SELECT s.join_email AS email, s.serialnumber, s.reading_ms - a."timestamp" AS offset_ms,
             count(*) AS supporting_pairs
      FROM step_trainer_by_owner s
      JOIN accelerometer_clean a
          ON a."user" = s.join_email AND a."timestamp" BETWEEN s.reading_ms - 200 AND s.reading_ms + 200
      GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY supporting_pairs DESC, abs(offset_ms), offset_ms) = 1
