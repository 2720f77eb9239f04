-- The eight default rules over the distinct valid stream records.
WITH r AS (SELECT DISTINCT shard_id, sequence_number, data FROM stream_records),
d AS (
  SELECT *, CASE WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                 THEN try(decode(from_base64(data))) END AS body FROM r),
j AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object FROM d),
t AS (SELECT *, CASE WHEN is_object AND json_type(body, '$.timestamp') = 'VARCHAR'
                     THEN json_extract_string(body, '$.timestamp') END AS ts FROM j),
v AS (SELECT * FROM t
      WHERE regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
        AND try_strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
e AS (
  SELECT CASE WHEN json_type(body, '$.event_id') = 'VARCHAR' THEN json_extract_string(body, '$.event_id') END AS event_id, CASE WHEN json_type(body, '$.user_id') = 'VARCHAR' THEN json_extract_string(body, '$.user_id') END AS user_id, CASE WHEN json_type(body, '$.session_id') = 'VARCHAR' THEN json_extract_string(body, '$.session_id') END AS session_id,
         timezone('UTC', CAST(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN replace(ts, 'Z', '+00:00')
                                   ELSE ts || '+00:00' END AS TIMESTAMPTZ)) AS "timestamp",
         CASE WHEN json_type(body, '$.event_type') = 'VARCHAR' THEN json_extract_string(body, '$.event_type') END AS event_type, CASE WHEN json_type(body, '$.product_id') = 'VARCHAR' THEN json_extract_string(body, '$.product_id') END AS product_id, CASE WHEN json_type(body, '$.category') = 'VARCHAR' THEN json_extract_string(body, '$.category') END AS category,
         CASE WHEN json_type(body, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(body, '$.price') AS DOUBLE) END AS price, CASE WHEN json_type(body, '$.device_type') = 'VARCHAR' THEN json_extract_string(body, '$.device_type') END AS device_type, CASE WHEN json_type(body, '$.ad_campaign_id') = 'VARCHAR' THEN json_extract_string(body, '$.ad_campaign_id') END AS ad_campaign_id,
         CASE WHEN json_type(body, '$.revenue') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(body, '$.revenue') AS DOUBLE) END AS revenue
  FROM v)
, c AS (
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
  FROM e)
SELECT * FROM (
  SELECT 'not_null' AS rule, 'event_id' AS column_name, n AS element_count, m1 AS missing_count, m1 AS unexpected_count, m1 = 0 AS success FROM c
  UNION ALL SELECT 'not_null', 'user_id', n, m2, m2, m2 = 0 FROM c
  UNION ALL SELECT 'not_null', 'timestamp', n, m3, m3, m3 = 0 FROM c
  UNION ALL SELECT 'in_set', 'event_type', n, m4, u4, u4 = 0 FROM c
  UNION ALL SELECT 'in_range', 'price', n, m5, u5, u5 = 0 FROM c
  UNION ALL SELECT 'in_range', 'revenue', n, m6, u6, u6 = 0 FROM c
  UNION ALL SELECT 'in_set', 'device_type', n, m7, u7, u7 = 0 FROM c
  UNION ALL SELECT 'fresh', 'timestamp', n, m3, u8, u8 = 0 FROM c)
