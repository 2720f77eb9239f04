-- Seven-day totals per category and product, ranked by revenue within category.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events),
t AS (
  SELECT category, product_id, CAST(sum(rev) AS DOUBLE) AS total_revenue,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(*) AS total_interactions
  FROM ev WHERE date >= DATE '2024-03-24' GROUP BY category, product_id)
SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST,
                                   product_id ASC NULLS LAST) AS INTEGER) AS rank_in_category
FROM t
