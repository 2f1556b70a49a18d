-- Active users per week of first activity and weeks since.
-- uses: accelerometer_clean
WITH weeks AS (
    SELECT DISTINCT "user", CAST(date_trunc('week', epoch_ms("timestamp")) AS DATE) AS monday FROM accelerometer_clean),
members AS (SELECT "user", min(monday) AS cohort_week FROM weeks GROUP BY ALL),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN members USING ("user") JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, monday, cohort_users
