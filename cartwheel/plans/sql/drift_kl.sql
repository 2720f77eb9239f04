-- Divergence of three categorical distributions over shared values, current against baseline.
WITH l AS (
  SELECT "timestamp" >= TIMESTAMPTZ '2024-02-15 00:00:00+00' AS cur, 'event_type' AS column_name, event_type AS value
  FROM storefront_events WHERE "timestamp" IS NOT NULL
  UNION ALL SELECT "timestamp" >= TIMESTAMPTZ '2024-02-15 00:00:00+00', 'device_type', device_type FROM storefront_events WHERE "timestamp" IS NOT NULL
  UNION ALL SELECT "timestamp" >= TIMESTAMPTZ '2024-02-15 00:00:00+00', 'category', category FROM storefront_events WHERE "timestamp" IS NOT NULL),
c AS (SELECT cur, column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY cur, column_name) AS share FROM c)
SELECT p.column_name || '_kl_divergence' AS metric, sum(p.share * ln(p.share / q.share)) AS value
FROM s p JOIN s q ON p.column_name = q.column_name AND p.value = q.value AND p.cur AND NOT q.cur
GROUP BY p.column_name
