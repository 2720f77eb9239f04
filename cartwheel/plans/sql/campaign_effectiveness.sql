-- Campaigns with at least 100 interactions from 2024-03-01 on.
WITH ev AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events)
SELECT ad_campaign_id, count(DISTINCT user_id) AS unique_users_reached, count(*) AS total_ad_interactions,
       CAST(sum(rev) AS DOUBLE) AS attributed_revenue,
       count(*) FILTER (WHERE event_type = 'purchase') AS conversions,
       CAST(round(sum(rev) / count(*), 2) AS DOUBLE) AS revenue_per_interaction,
       round(CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE) / count(*) * 100, 2) AS conversion_rate_pct
FROM ev WHERE ad_campaign_id IS NOT NULL AND date >= DATE '2024-03-01'
GROUP BY ad_campaign_id HAVING count(*) >= 100
ORDER BY attributed_revenue DESC NULLS LAST
