-- Every typed event with its UTC date and hour and the two flags.
SELECT event_id, user_id, session_id, timezone('UTC', "timestamp") AS "timestamp", event_type, product_id,
       category, price, device_type, ad_campaign_id, revenue,
       CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
       CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END AS is_purchase,
       CASE WHEN ad_campaign_id IS NOT NULL THEN 1 ELSE 0 END AS is_ad_driven
FROM storefront_events
