-- Hour folders holding objects landed on or after 2024-03-01 and none landed before.
SELECT regexp_extract(path, '^year=([^/]*)/', 1) AS year, regexp_extract(path, '/month=([^/]*)/', 1) AS month,
       regexp_extract(path, '/day=([^/]*)/', 1) AS day, regexp_extract(path, '/hour=([^/]*)/', 1) AS hour
FROM raw_zone_files GROUP BY ALL
HAVING count(*) FILTER (WHERE landed_ts < TIMESTAMPTZ '2024-03-01 00:00:00+00') = 0
