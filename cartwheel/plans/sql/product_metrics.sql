-- One row per product, category and UTC date.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events)
SELECT product_id, category, date,
       count(*) AS total_views,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS total_purchases,
       CAST(sum(rev) AS DOUBLE) AS total_revenue,
       avg(price) AS avg_price,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE) / count(*) AS conversion_rate
FROM ev GROUP BY product_id, category, date
