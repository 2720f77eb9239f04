-- Rows loaded per analytics table by the batch job over the raw zone.
WITH o AS (
  SELECT path, CASE WHEN CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END
                    THEN body END AS body
  FROM raw_zone_files),
t AS (SELECT *, CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR' THEN json_extract_string(body, '$.timestamp') END AS ts FROM o)
, e AS (SELECT CASE WHEN json_type(body, '$.event_id') = 'VARCHAR' THEN json_extract_string(body, '$.event_id') END AS event_id,
       CASE WHEN json_type(body, '$.user_id') = 'VARCHAR' THEN json_extract_string(body, '$.user_id') END AS user_id,
       CASE WHEN json_type(body, '$.session_id') = 'VARCHAR' THEN json_extract_string(body, '$.session_id') END AS session_id,
       CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                   AND try_strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
              THEN timezone('UTC', CAST(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN replace(ts, 'Z', '+00:00')
                                             ELSE ts || '+00:00' END AS TIMESTAMPTZ)) END AS "timestamp",
       CASE WHEN json_type(body, '$.event_type') = 'VARCHAR' THEN json_extract_string(body, '$.event_type') END AS event_type,
       CASE WHEN json_type(body, '$.product_id') = 'VARCHAR' THEN json_extract_string(body, '$.product_id') END AS product_id,
       CASE WHEN json_type(body, '$.category') = 'VARCHAR' THEN json_extract_string(body, '$.category') END AS category,
       CASE WHEN json_type(body, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(body, '$.price') AS DOUBLE) END AS price,
       CASE WHEN json_type(body, '$.device_type') = 'VARCHAR' THEN json_extract_string(body, '$.device_type') END AS device_type,
       CASE WHEN json_type(body, '$.ad_campaign_id') = 'VARCHAR' THEN json_extract_string(body, '$.ad_campaign_id') END AS ad_campaign_id,
       CASE WHEN json_type(body, '$.revenue') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(body, '$.revenue') AS DOUBLE) END AS revenue FROM t),
x AS (SELECT *, CAST("timestamp" AS DATE) AS date FROM e)
SELECT 'events' AS table_name, count(*) AS row_count FROM x
UNION ALL SELECT 'session_metrics', count(*) FROM (SELECT DISTINCT user_id, session_id, date FROM x)
UNION ALL SELECT 'product_metrics', count(*) FROM (SELECT DISTINCT product_id, category, date FROM x)
