-- Share of each non-null value of three categorical columns.
WITH l AS (
  SELECT 'event_type' AS column_name, event_type AS value FROM storefront_events
  UNION ALL SELECT 'device_type', device_type FROM storefront_events
  UNION ALL SELECT 'category', category FROM storefront_events),
c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c
