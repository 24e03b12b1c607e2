SELECT event_id, event_type, event_ts, CAST(event_ts AS DATE) AS event_date, user_id, session_id,
       json_extract_string(payload, '$.campaign_id') AS campaign_id,
       json_extract_string(payload, '$.currency') AS currency,
       inserted_at,
       CASE WHEN event_type = 'view_item' THEN 1 ELSE 0 END AS is_view_item,
       CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END AS is_add_to_cart,
       CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END AS is_purchase
FROM bronze_events
