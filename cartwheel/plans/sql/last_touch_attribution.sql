-- Purchases and their revenue by the campaign that the user clicked last within 30 days.
WITH p AS (
  SELECT row_number() OVER () AS n, user_id, "timestamp" AS at,
         CASE WHEN isnan(revenue) THEN NULL ELSE CAST(revenue AS DECIMAL(18,2)) END AS rev
  FROM storefront_events WHERE event_type = 'purchase'),
t AS (
  SELECT user_id, "timestamp" AS touched, min(ad_campaign_id) AS campaign FROM storefront_events
  WHERE event_type = 'ad_click' AND user_id IS NOT NULL AND "timestamp" IS NOT NULL AND ad_campaign_id IS NOT NULL
  GROUP BY ALL),
c AS (
  SELECT p.n, arg_max(t.campaign, t.touched) AS campaign
  FROM p JOIN t ON p.user_id = t.user_id AND t.touched <= p.at AND t.touched >= p.at - INTERVAL 720 HOUR GROUP BY p.n)
SELECT c.campaign AS ad_campaign_id, count(*) AS conversions, CAST(sum(p.rev) AS DOUBLE) AS attributed_revenue
FROM p LEFT JOIN c ON p.n = c.n GROUP BY c.campaign
