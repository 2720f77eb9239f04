-- Sessions that touched both of two products, and each of them.
WITH t AS (SELECT DISTINCT session_id, product_id FROM storefront_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS sessions FROM t GROUP BY product_id),
p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions_together
  FROM t a JOIN t b ON a.session_id = b.session_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, sessions_together, x.sessions AS sessions_a, y.sessions AS sessions_b
FROM p JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b
