-- Daily users, revenue, purchases, page views and conversion from 2024-03-01 on.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events)
SELECT date,
       count(DISTINCT user_id) AS daily_active_users,
       CAST(sum(rev) AS DOUBLE) AS total_revenue,
       count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases,
       count(*) FILTER (WHERE event_type = 'page_view') AS total_page_views,
       round(CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE event_type = 'page_view'), 0) * 100, 2) AS conversion_rate_pct
FROM ev WHERE date >= DATE '2024-03-01'
GROUP BY date ORDER BY date DESC
