-- Seven-day users, mean revenue per event, purchases, page views and conversion per device.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events)
SELECT device_type, count(DISTINCT user_id) AS unique_users,
       CAST(sum(rev) AS DOUBLE) / count(rev) AS avg_revenue_per_user,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       round(CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE event_type = 'page_view'), 0) * 100, 2) AS conversion_rate
FROM ev WHERE date >= DATE '2024-03-24'
GROUP BY device_type ORDER BY avg_revenue_per_user DESC NULLS LAST
