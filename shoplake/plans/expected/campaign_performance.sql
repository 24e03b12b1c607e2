SELECT campaign_id, first_event_ts, last_event_ts, total_events, total_views, total_add_to_cart, total_purchases,
       unique_users, total_revenue,
       CASE WHEN total_views > 0 THEN CAST(total_add_to_cart AS DOUBLE) / CAST(total_views AS DOUBLE) END AS view_to_cart_rate,
       CASE WHEN total_add_to_cart > 0 THEN CAST(total_purchases AS DOUBLE) / CAST(total_add_to_cart AS DOUBLE) END AS cart_to_purchase_rate,
       CASE WHEN total_views > 0 THEN CAST(total_purchases AS DOUBLE) / CAST(total_views AS DOUBLE) END AS view_to_purchase_rate,
       CASE WHEN total_purchases > 0 THEN CAST(total_revenue AS DOUBLE) / CAST(total_purchases AS DOUBLE) END AS avg_ticket
FROM dim_campaigns
