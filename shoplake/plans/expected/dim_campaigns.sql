SELECT e.campaign_id, min(e.event_ts) AS first_event_ts, max(e.event_ts) AS last_event_ts, count(*) AS total_events,
       CAST(sum(e.is_view_item) AS BIGINT) AS total_views, CAST(sum(e.is_add_to_cart) AS BIGINT) AS total_add_to_cart,
       CAST(sum(e.is_purchase) AS BIGINT) AS total_purchases, count(DISTINCT e.user_id) AS unique_users,
       sum(i.gross_revenue) AS total_revenue
FROM (SELECT * FROM fct_events WHERE campaign_id IS NOT NULL) e
LEFT JOIN (SELECT event_id, gross_revenue FROM fct_event_items WHERE event_id IS NOT NULL AND campaign_id IS NOT NULL) i
  ON e.event_id = i.event_id
GROUP BY e.campaign_id
