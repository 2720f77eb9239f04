-- Raw-zone objects filed under a folder other than the UTC hour of their event time.
WITH o AS (
  SELECT path, body, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object FROM raw_zone_files),
t AS (SELECT *, CASE WHEN is_object AND json_type(body, '$.timestamp') = 'VARCHAR'
                     THEN json_extract_string(body, '$.timestamp') END AS ts FROM o),
v AS (
  SELECT path, CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN replace(ts, 'Z', '+00:00') ELSE ts || '+00:00' END AS zoned
  FROM t
  WHERE regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
    AND try_strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
u AS (SELECT path, timezone('UTC', CAST(zoned AS TIMESTAMPTZ)) AS utc FROM v),
p AS (
  SELECT path, strftime(utc, '%Y') AS utc_year, strftime(utc, '%m') AS utc_month,
         strftime(utc, '%d') AS utc_day, strftime(utc, '%H') AS utc_hour FROM u)
SELECT * FROM p
WHERE path NOT LIKE 'year=' || utc_year || '/month=' || utc_month || '/day=' || utc_day || '/hour=' || utc_hour || '/%'
