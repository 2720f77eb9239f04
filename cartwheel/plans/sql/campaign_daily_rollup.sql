-- Interactions, reach and revenue per campaign and UTC date.
SELECT ad_campaign_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       count(*) AS total_ad_interactions, count(DISTINCT user_id) AS unique_users_reached,
       CAST(sum(CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END) AS DOUBLE) AS attributed_revenue
FROM storefront_events WHERE ad_campaign_id IS NOT NULL GROUP BY ALL
