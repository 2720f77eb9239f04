-- Events that break a default rule, with the rules they break.
WITH t AS (
  SELECT *, concat_ws(',',
      CASE WHEN "timestamp" IS NOT NULL AND "timestamp" < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'fresh:timestamp' END,
      CASE WHEN price IS NOT NULL AND NOT isnan(price) AND (price < 0 OR price > 10000) THEN 'in_range:price' END,
      CASE WHEN revenue IS NOT NULL AND NOT isnan(revenue) AND revenue < 0 THEN 'in_range:revenue' END,
      CASE WHEN device_type IS NOT NULL AND device_type NOT IN ('mobile', 'desktop', 'tablet') THEN 'in_set:device_type' END,
      CASE WHEN event_type IS NOT NULL AND event_type NOT IN ('page_view', 'add_to_cart', 'purchase', 'search', 'ad_click') THEN 'in_set:event_type' END,
      CASE WHEN event_id IS NULL THEN 'not_null:event_id' END,
      CASE WHEN "timestamp" IS NULL THEN 'not_null:timestamp' END,
      CASE WHEN user_id IS NULL THEN 'not_null:user_id' END) AS failed_rules
  FROM storefront_events)
SELECT event_id, user_id, session_id, timezone('UTC', "timestamp") AS "timestamp", event_type, product_id, category,
       price, device_type, location, ad_campaign_id, revenue, failed_rules
FROM t WHERE failed_rules <> ''
