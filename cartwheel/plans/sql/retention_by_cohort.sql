-- Users active in each week after the one of their first event.
WITH w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week
  FROM storefront_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
c AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM f GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INT) AS week_number, cohort_users, count(*) AS active_users,
       count(*) / CAST(cohort_users AS DOUBLE) AS retention
FROM f JOIN c USING (cohort_week) GROUP BY cohort_week, week, cohort_users
