-- Per UTC arrival date: valid records, records over an hour late, and the largest lateness in seconds.
WITH r AS (SELECT DISTINCT shard_id, sequence_number, arrival_ts, data FROM stream_records),
d AS (
  SELECT *, CASE WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                 THEN try(decode(from_base64(data))) END AS payload FROM r),
j AS (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object FROM d),
t AS (SELECT *, CASE WHEN is_object AND json_type(payload, '$.timestamp') = 'VARCHAR'
                     THEN json_extract_string(payload, '$.timestamp') END AS ts FROM j),
v AS (
  SELECT *, CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN ts ELSE ts || 'Z' END AS zoned FROM t
  WHERE regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
    AND try_strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
l AS (
  SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date,
         epoch_us(arrival_ts) - epoch_us(CAST(replace(zoned, 'Z', '+00:00') AS TIMESTAMPTZ)) AS late_us
  FROM v)
SELECT arrival_date, count(*) AS valid_records,
       count(*) FILTER (WHERE late_us > 3600000000) AS late_records,
       CAST(trunc(max(late_us) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM l GROUP BY arrival_date
