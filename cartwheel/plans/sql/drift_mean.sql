-- Percentage change of mean price and revenue, from before 2024-02-15 to after.
WITH s AS (
  SELECT avg(CASE WHEN "timestamp" >= TIMESTAMPTZ '2024-02-15 00:00:00+00' AND NOT isnan(price) THEN price END) AS cp,
         avg(CASE WHEN "timestamp" < TIMESTAMPTZ '2024-02-15 00:00:00+00' AND NOT isnan(price) THEN price END) AS bp,
         avg(CASE WHEN "timestamp" >= TIMESTAMPTZ '2024-02-15 00:00:00+00' AND NOT isnan(revenue) THEN revenue END) AS cr,
         avg(CASE WHEN "timestamp" < TIMESTAMPTZ '2024-02-15 00:00:00+00' AND NOT isnan(revenue) THEN revenue END) AS br
  FROM storefront_events)
SELECT 'price_drift_pct' AS metric, abs(cp - bp) / nullif(bp, 0) * 100 AS value FROM s
UNION ALL SELECT 'revenue_drift_pct', abs(cr - br) / nullif(br, 0) * 100 FROM s
