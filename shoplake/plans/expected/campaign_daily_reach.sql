SELECT event_date, campaign_id, count(DISTINCT user_id) AS unique_users
FROM fct_events WHERE campaign_id IS NOT NULL GROUP BY event_date, campaign_id
