-- The landed raw zone read back: one object per distinct valid record, in its hour folder.
WITH r AS (SELECT DISTINCT shard_id, sequence_number, data FROM stream_records),
d AS (
  SELECT *, CASE WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                 THEN try(decode(from_base64(data))) END AS payload FROM r),
j AS (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object FROM d),
t AS (SELECT *, CASE WHEN is_object AND json_type(payload, '$.timestamp') = 'VARCHAR'
                     THEN json_extract_string(payload, '$.timestamp') END AS ts FROM j)
SELECT sequence_number, json_extract_string(payload, '$.event_id') AS event_id,
       substr(ts, 1, 4) AS year, substr(ts, 6, 2) AS month, substr(ts, 9, 2) AS day, substr(ts, 12, 2) AS hour
FROM t
WHERE regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
  AND try_strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
