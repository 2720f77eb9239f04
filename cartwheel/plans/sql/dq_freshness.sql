-- The default rules of one kind.
SELECT * FROM (
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE event_id IS NULL) AS m1,
    count(*) FILTER (WHERE user_id IS NULL) AS m2,
    count(*) FILTER (WHERE "timestamp" IS NULL) AS m3,
    count(*) FILTER (WHERE event_type IS NULL) AS m4,
    count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'add_to_cart', 'purchase', 'search', 'ad_click')) AS u4,
    count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS m5,
    count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND (price < 0 OR price > 10000)) AS u5,
    count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) AS m6,
    count(*) FILTER (WHERE revenue IS NOT NULL AND NOT isnan(revenue) AND revenue < 0) AS u6,
    count(*) FILTER (WHERE device_type IS NULL) AS m7,
    count(*) FILTER (WHERE device_type IS NOT NULL AND device_type NOT IN ('mobile', 'desktop', 'tablet')) AS u7,
    count(*) FILTER (WHERE "timestamp" IS NOT NULL AND "timestamp" < TIMESTAMPTZ '2024-01-01 00:00:00+00') AS u8
  FROM storefront_events)
SELECT * FROM (
  SELECT 'not_null' AS rule, 'event_id' AS column_name, n AS element_count, m1 AS missing_count, m1 AS unexpected_count, m1 = 0 AS success FROM c
  UNION ALL SELECT 'not_null', 'user_id', n, m2, m2, m2 = 0 FROM c
  UNION ALL SELECT 'not_null', 'timestamp', n, m3, m3, m3 = 0 FROM c
  UNION ALL SELECT 'in_set', 'event_type', n, m4, u4, u4 = 0 FROM c
  UNION ALL SELECT 'in_range', 'price', n, m5, u5, u5 = 0 FROM c
  UNION ALL SELECT 'in_range', 'revenue', n, m6, u6, u6 = 0 FROM c
  UNION ALL SELECT 'in_set', 'device_type', n, m7, u7, u7 = 0 FROM c
  UNION ALL SELECT 'fresh', 'timestamp', n, m3, u8, u8 = 0 FROM c)
) WHERE rule = 'fresh'
