-- Lifetime value, sessions, purchases, last activity and value band per user.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events),
u AS (
  SELECT user_id, count(DISTINCT session_id) AS total_sessions, CAST(sum(rev) AS DOUBLE) AS lifetime_value,
         count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases, max(date) AS last_activity_date
  FROM ev GROUP BY user_id)
SELECT *, CASE WHEN lifetime_value >= 1000 THEN 'High Value' WHEN lifetime_value >= 500 THEN 'Medium Value'
               WHEN lifetime_value > 0 THEN 'Low Value' ELSE 'Browser' END AS customer_segment
FROM u
