-- Hourly totals of the distinct valid stream records, by UTC event hour.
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
SELECT CAST("timestamp" AS DATE) AS date, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM e GROUP BY 1, 2
