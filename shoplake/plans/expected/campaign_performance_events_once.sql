SELECT campaign_id, first_event_ts, last_event_ts, total_events, total_views, total_add_to_cart, total_purchases,
       unique_users, total_revenue,
       CASE WHEN total_views > 0 THEN CAST(total_add_to_cart AS DOUBLE) / CAST(total_views AS DOUBLE) END AS view_to_cart_rate,
       CASE WHEN total_add_to_cart > 0 THEN CAST(total_purchases AS DOUBLE) / CAST(total_add_to_cart AS DOUBLE) END AS cart_to_purchase_rate,
       CASE WHEN total_views > 0 THEN CAST(total_purchases AS DOUBLE) / CAST(total_views AS DOUBLE) END AS view_to_purchase_rate,
       CASE WHEN total_purchases > 0 THEN CAST(total_revenue AS DOUBLE) / CAST(total_purchases AS DOUBLE) END AS avg_ticket
FROM (
  SELECT e.campaign_id, min(e.event_ts) AS first_event_ts, max(e.event_ts) AS last_event_ts, count(*) AS total_events,
         CAST(sum(e.is_view_item) AS BIGINT) AS total_views, CAST(sum(e.is_add_to_cart) AS BIGINT) AS total_add_to_cart,
         CAST(sum(e.is_purchase) AS BIGINT) AS total_purchases, count(DISTINCT e.user_id) AS unique_users,
         sum(r.item_revenue) AS total_revenue
  FROM (SELECT * FROM fct_events WHERE campaign_id IS NOT NULL) e
  LEFT JOIN (SELECT event_id, sum(gross_revenue) AS item_revenue FROM fct_event_items
             WHERE event_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY event_id) r
    ON e.event_id = r.event_id
  GROUP BY e.campaign_id)
