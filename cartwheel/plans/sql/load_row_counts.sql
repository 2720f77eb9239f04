-- Rows loaded per analytics table for all typed events.
WITH x AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM storefront_events)
SELECT 'events' AS table_name, count(*) AS row_count FROM x
UNION ALL SELECT 'session_metrics', count(*) FROM (SELECT DISTINCT user_id, session_id, date FROM x)
UNION ALL SELECT 'product_metrics', count(*) FROM (SELECT DISTINCT product_id, category, date FROM x)
