SELECT u.user_id,
       (SELECT count(DISTINCT e.event_id) FROM fct_events e WHERE e.user_id = u.user_id AND e.is_purchase = 1) AS purchase_events,
       coalesce((SELECT sum(i.gross_revenue) FROM fct_event_items i WHERE i.user_id = u.user_id AND i.event_type = 'purchase'),
                CAST(0 AS DECIMAL(38,0))) AS purchase_revenue
FROM dim_users u
