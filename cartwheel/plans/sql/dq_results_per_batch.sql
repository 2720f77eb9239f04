-- The eight default rules on every batch body that is a JSON array, one row per batch and rule.
WITH b AS (
  SELECT batch_key, body FROM event_batches
  WHERE CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'ARRAY' ELSE false END),
e AS (SELECT batch_key, unnest(json_extract(body, '$[*]')) AS e FROM b),
o AS (SELECT batch_key, e FROM e WHERE json_type(e) = 'OBJECT'),
v AS (
  SELECT batch_key,
         json_extract_string(e, '$.event_id') AS event_id, json_extract_string(e, '$.user_id') AS user_id,
         json_extract_string(e, '$.timestamp') AS ts, json_extract_string(e, '$.event_type') AS event_type,
         json_extract_string(e, '$.price') AS price, json_extract_string(e, '$.revenue') AS revenue,
         json_extract_string(e, '$.device_type') AS device_type
  FROM o),
p AS (
  SELECT *, try_cast(price AS DOUBLE) AS price_n, try_cast(revenue AS DOUBLE) AS revenue_n,
         CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                   AND try_strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
              THEN CAST(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN replace(ts, 'Z', '+00:00')
                             ELSE ts || '+00:00' END AS TIMESTAMPTZ) END AS ts_t
  FROM v),
c AS (
  SELECT b.batch_key, count(p.batch_key) AS n,
    count(*) FILTER (WHERE p.batch_key IS NOT NULL AND event_id IS NULL) AS m1,
    count(*) FILTER (WHERE p.batch_key IS NOT NULL AND user_id IS NULL) AS m2,
    count(*) FILTER (WHERE p.batch_key IS NOT NULL AND ts IS NULL) AS m3,
    count(*) FILTER (WHERE p.batch_key IS NOT NULL AND event_type IS NULL) AS m4,
    count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'add_to_cart', 'purchase', 'search', 'ad_click')) AS u4,
    count(*) FILTER (WHERE p.batch_key IS NOT NULL AND price IS NULL) AS m5,
    count(*) FILTER (WHERE price IS NOT NULL AND (price_n IS NULL OR price_n < 0 OR price_n > 10000)) AS u5,
    count(*) FILTER (WHERE p.batch_key IS NOT NULL AND revenue IS NULL) AS m6,
    count(*) FILTER (WHERE revenue IS NOT NULL AND (revenue_n IS NULL OR revenue_n < 0)) AS u6,
    count(*) FILTER (WHERE p.batch_key IS NOT NULL AND device_type IS NULL) AS m7,
    count(*) FILTER (WHERE device_type IS NOT NULL AND device_type NOT IN ('mobile', 'desktop', 'tablet')) AS u7,
    count(*) FILTER (WHERE ts IS NOT NULL AND (ts_t IS NULL OR ts_t < TIMESTAMPTZ '2024-01-01 00:00:00+00')) AS u8
  FROM b LEFT JOIN p USING (batch_key) GROUP BY b.batch_key)
SELECT batch_key, 'not_null' AS rule, 'event_id' AS column_name, n AS element_count, m1 AS missing_count, m1 AS unexpected_count, m1 = 0 AS success FROM c
UNION ALL SELECT batch_key, 'not_null', 'user_id', n, m2, m2, m2 = 0 FROM c
UNION ALL SELECT batch_key, 'not_null', 'timestamp', n, m3, m3, m3 = 0 FROM c
UNION ALL SELECT batch_key, 'in_set', 'event_type', n, m4, u4, u4 = 0 FROM c
UNION ALL SELECT batch_key, 'in_range', 'price', n, m5, u5, u5 = 0 FROM c
UNION ALL SELECT batch_key, 'in_range', 'revenue', n, m6, u6, u6 = 0 FROM c
UNION ALL SELECT batch_key, 'in_set', 'device_type', n, m7, u7, u7 = 0 FROM c
UNION ALL SELECT batch_key, 'fresh', 'timestamp', n, m3, u8, u8 = 0 FROM c
