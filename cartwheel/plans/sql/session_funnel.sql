-- Seven-day funnel steps reached per session and user.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events)
SELECT session_id, user_id,
       CAST(max(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS INTEGER) AS has_page_view,
       CAST(max(CASE WHEN event_type = 'search' THEN 1 ELSE 0 END) AS INTEGER) AS has_search,
       CAST(max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS INTEGER) AS has_add_to_cart,
       CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS has_purchase,
       CAST(sum(rev) AS DOUBLE) AS session_revenue
FROM ev WHERE date >= DATE '2024-03-24'
GROUP BY session_id, user_id
