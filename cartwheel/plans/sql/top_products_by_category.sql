-- The five highest-revenue products per category over seven days.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events),
t AS (
  SELECT category, product_id, CAST(sum(rev) AS DOUBLE) AS total_revenue,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(*) AS total_interactions
  FROM ev WHERE date >= DATE '2024-03-24' GROUP BY category, product_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST,
                                product_id ASC NULLS LAST) AS rk FROM t)
SELECT category, product_id, total_revenue, purchases, total_interactions,
       round(CAST(purchases AS DOUBLE) / nullif(total_interactions, 0) * 100, 2) AS conversion_rate
FROM r WHERE rk <= 5
ORDER BY category ASC NULLS LAST, total_revenue DESC NULLS LAST, product_id ASC NULLS LAST
