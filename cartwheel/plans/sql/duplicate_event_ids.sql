-- Event ids on two or more rows, with how many distinct whole rows they carry.
WITH r AS (
  SELECT event_id, count(*) AS copies FROM storefront_events WHERE event_id IS NOT NULL
  GROUP BY event_id, user_id, session_id, "timestamp", event_type, product_id, category, price, device_type,
           location, ad_campaign_id, revenue)
SELECT event_id, CAST(sum(copies) AS BIGINT) AS occurrences, count(*) AS distinct_rows
FROM r GROUP BY event_id HAVING sum(copies) >= 2
