-- Seven-day traffic, users and revenue by UTC hour of day.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day,
         CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events)
SELECT hour_of_day, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       CAST(sum(rev) AS DOUBLE) AS hourly_revenue, CAST(sum(rev) AS DOUBLE) / count(rev) AS avg_revenue_per_event
FROM ev WHERE date >= DATE '2024-03-24'
GROUP BY hour_of_day ORDER BY hour_of_day
