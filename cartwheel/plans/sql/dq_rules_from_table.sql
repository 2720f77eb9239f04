-- Every rule of the rules table against all events, one row per rule id.
WITH ev AS (
  SELECT *, CAST(price AS VARCHAR) AS _price FROM storefront_events),
long AS (
  SELECT q.rule_id, q.rule_type, q.column_name, q.value_set, q.min_value, q.max_value, q.min_time,
         CASE q.column_name WHEN 'event_id' THEN e.event_id WHEN 'user_id' THEN e.user_id
              WHEN 'session_id' THEN e.session_id WHEN 'event_type' THEN e.event_type
              WHEN 'category' THEN e.category WHEN 'device_type' THEN e.device_type
              WHEN 'product_id' THEN e.product_id WHEN 'ad_campaign_id' THEN e.ad_campaign_id END AS s,
         CASE q.column_name WHEN 'price' THEN e.price WHEN 'revenue' THEN e.revenue END AS x,
         CASE q.column_name WHEN 'timestamp' THEN e."timestamp" END AS t,
         q.column_name IN ('price', 'revenue') AS is_num, q.column_name = 'timestamp' AS is_time
  FROM quality_rules q CROSS JOIN ev e),
flags AS (
  SELECT *, CASE WHEN is_num THEN x IS NULL OR isnan(x) WHEN is_time THEN t IS NULL ELSE s IS NULL END AS miss FROM long),
judged AS (
  SELECT *, CASE
      WHEN rule_type = 'not_null' THEN miss
      WHEN miss THEN false
      WHEN rule_type = 'in_set' THEN NOT list_contains(value_set, s)
      WHEN rule_type = 'in_range' THEN (min_value IS NOT NULL AND x < min_value) OR (max_value IS NOT NULL AND x > max_value)
      WHEN rule_type = 'fresh' THEN t < min_time END AS bad
  FROM flags)
SELECT q.rule_id, q.suite_name, q.rule_type, q.column_name, count(*) AS element_count,
       count(*) FILTER (WHERE miss) AS missing_count, count(*) FILTER (WHERE bad) AS unexpected_count,
       count(*) FILTER (WHERE bad) = 0 AS success
FROM judged j JOIN quality_rules q USING (rule_id)
GROUP BY q.rule_id, q.suite_name, q.rule_type, q.column_name
