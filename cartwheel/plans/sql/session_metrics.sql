-- One row per user, session and UTC date.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events)
SELECT user_id, session_id, date,
       count(*) AS total_events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(sum(rev) AS DOUBLE) AS session_revenue,
       count(DISTINCT product_id) AS unique_products_viewed,
       first(device_type ORDER BY "timestamp" ASC NULLS LAST, event_id ASC NULLS LAST, device_type ASC NULLS LAST) AS device_type
FROM ev GROUP BY user_id, session_id, date
