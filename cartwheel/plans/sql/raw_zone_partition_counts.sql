-- Objects, body bytes and landing span per hour folder of the raw zone.
SELECT regexp_extract(path, '^year=([^/]*)/', 1) AS year, regexp_extract(path, '/month=([^/]*)/', 1) AS month,
       regexp_extract(path, '/day=([^/]*)/', 1) AS day, regexp_extract(path, '/hour=([^/]*)/', 1) AS hour,
       count(*) AS objects, CAST(sum(octet_length(encode(body))) AS BIGINT) AS bytes,
       timezone('UTC', min(landed_ts)) AS first_landed, timezone('UTC', max(landed_ts)) AS last_landed
FROM raw_zone_files GROUP BY ALL
