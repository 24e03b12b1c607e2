SELECT product_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       sum(qty) AS total_qty_sold, sum(gross_revenue) AS total_revenue,
       count(DISTINCT CASE WHEN event_type = 'view_item' THEN event_id END) AS total_views,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS total_purchases
FROM fct_event_items WHERE product_id IS NOT NULL GROUP BY product_id
