-- Each current day against the whole baseline period.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         "timestamp" >= TIMESTAMPTZ '2024-02-15 00:00:00+00' AS cur
  FROM storefront_events WHERE "timestamp" IS NOT NULL),
b AS (SELECT avg(CASE WHEN NOT isnan(price) THEN price END) AS bp, avg(CASE WHEN NOT isnan(revenue) THEN revenue END) AS br
      FROM ev WHERE NOT cur),
d AS (SELECT date, avg(CASE WHEN NOT isnan(price) THEN price END) AS cp, avg(CASE WHEN NOT isnan(revenue) THEN revenue END) AS cr
      FROM ev WHERE cur GROUP BY date),
means AS (
  SELECT date, 'price_drift_pct' AS metric, abs(cp - bp) / nullif(bp, 0) * 100 AS value FROM d, b
  UNION ALL SELECT date, 'revenue_drift_pct', abs(cr - br) / nullif(br, 0) * 100 FROM d, b),
l AS (
  SELECT cur, date, 'event_type' AS column_name, event_type AS value FROM ev
  UNION ALL SELECT cur, date, 'device_type', device_type FROM ev
  UNION ALL SELECT cur, date, 'category', category FROM ev),
cd AS (SELECT date, column_name, value, count(*) AS n FROM l WHERE cur AND value IS NOT NULL GROUP BY ALL),
pd AS (SELECT *, n / sum(n) OVER (PARTITION BY date, column_name) AS p FROM cd),
cb AS (SELECT column_name, value, count(*) AS n FROM l WHERE NOT cur AND value IS NOT NULL GROUP BY ALL),
qb AS (SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS q FROM cb)
SELECT * FROM means
UNION ALL
SELECT pd.date, pd.column_name || '_kl_divergence', sum(p * ln(p / q))
FROM pd JOIN qb USING (column_name, value) GROUP BY pd.date, pd.column_name
