-- Count and share of seven-day sessions reaching each funnel step.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM storefront_events),
f AS (
  SELECT max(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS pv,
         max(CASE WHEN event_type = 'search' THEN 1 ELSE 0 END) AS se,
         max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS ac,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS pu
  FROM ev WHERE date >= DATE '2024-03-24' GROUP BY session_id, user_id),
t AS (SELECT count(*) AS n, CAST(sum(pv) AS BIGINT) AS pv, CAST(sum(se) AS BIGINT) AS se,
             CAST(sum(ac) AS BIGINT) AS ac, CAST(sum(pu) AS BIGINT) AS pu FROM f)
SELECT 'Page View' AS funnel_step, pv AS sessions_count, round(CAST(pv AS DOUBLE) / nullif(n, 0) * 100, 2) AS percentage FROM t
UNION ALL SELECT 'Search', se, round(CAST(se AS DOUBLE) / nullif(n, 0) * 100, 2) FROM t
UNION ALL SELECT 'Add to Cart', ac, round(CAST(ac AS DOUBLE) / nullif(n, 0) * 100, 2) FROM t
UNION ALL SELECT 'Purchase', pu, round(CAST(pu AS DOUBLE) / nullif(n, 0) * 100, 2) FROM t
