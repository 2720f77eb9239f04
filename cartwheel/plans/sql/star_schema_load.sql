-- Every event with the values of its dimensions.
SELECT event_id, "timestamp", event_type, price, revenue, user_id, product_id, category, ad_campaign_id, device_type,
       location.country AS country, location.city AS city, CAST(timezone('UTC', "timestamp") AS DATE) AS date
FROM storefront_events
