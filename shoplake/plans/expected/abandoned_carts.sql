SELECT a.user_id, a.product_id, max(a.event_ts) AS last_added_ts, count(DISTINCT a.event_id) AS add_events
FROM fct_event_items a
WHERE a.event_type = 'add_to_cart' AND a.user_id IS NOT NULL AND a.product_id IS NOT NULL AND a.event_ts IS NOT NULL
GROUP BY a.user_id, a.product_id
HAVING max(a.event_ts) > coalesce((
    SELECT max(p.event_ts) FROM fct_event_items p
    WHERE p.event_type = 'purchase' AND p.user_id = a.user_id AND p.product_id = a.product_id), TIMESTAMP '1900-01-01')
