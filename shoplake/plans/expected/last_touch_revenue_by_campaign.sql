SELECT d.last_campaign_id, count(*) AS users, sum(r.purchase_revenue) AS purchase_revenue
FROM dim_users d JOIN user_revenue r ON d.user_id = r.user_id
GROUP BY d.last_campaign_id
