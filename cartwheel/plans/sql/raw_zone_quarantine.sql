-- Raw-zone objects whose body is not exactly one JSON object.
SELECT path, body FROM raw_zone_files WHERE NOT (CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END)
