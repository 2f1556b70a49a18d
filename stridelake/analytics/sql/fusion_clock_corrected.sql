-- Clean readings of one person's trainer and phone at one instant, once the trainer's clock is set right.
-- uses: device_clock_offsets
SELECT s.*, a.x AS accel_x, a.y AS accel_y, a.z AS accel_z
FROM (SELECT s.*, coalesce(o.offset_ms, 0) AS offset_ms
      FROM step_trainer_by_owner s
      LEFT JOIN device_clock_offsets o ON o.email = s.join_email AND o.supporting_pairs >= 5) s
JOIN accelerometer_clean a ON a."user" = s.join_email AND a."timestamp" = s.reading_ms - s.offset_ms
