-- Size and averages of each customer value band.
WITH ev AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events),
u AS (
  SELECT user_id, count(DISTINCT session_id) AS total_sessions, CAST(sum(rev) AS DOUBLE) AS lifetime_value,
         count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases
  FROM ev GROUP BY user_id),
s AS (
  SELECT *, CASE WHEN lifetime_value >= 1000 THEN 'High Value' WHEN lifetime_value >= 500 THEN 'Medium Value'
                 WHEN lifetime_value > 0 THEN 'Low Value' ELSE 'Browser' END AS customer_segment
  FROM u)
SELECT customer_segment, count(*) AS user_count, avg(lifetime_value) AS avg_lifetime_value,
       avg(CAST(total_purchases AS DOUBLE)) AS avg_purchases, avg(CAST(total_sessions AS DOUBLE)) AS avg_sessions
FROM s GROUP BY customer_segment ORDER BY avg_lifetime_value DESC NULLS LAST
