-- Events and exact distinct users per date from 2024-03-01; the query's estimate must lie within 5% of these users.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS total_events, count(DISTINCT user_id) AS approx_active_users
FROM storefront_events WHERE CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-01'
GROUP BY 1
