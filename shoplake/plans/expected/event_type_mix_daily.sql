SELECT event_date, event_type, count(*) AS events,
       CAST(CASE WHEN event_type IN ('view_item', 'add_to_cart', 'purchase') THEN 1 ELSE 0 END AS INTEGER) AS flagged
FROM fct_events GROUP BY event_date, event_type
