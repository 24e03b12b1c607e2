SELECT product_id, first_event_ts, last_event_ts, total_views, total_purchases, total_qty_sold, total_revenue,
       CASE WHEN total_views > 0 THEN CAST(total_purchases AS DOUBLE) / CAST(total_views AS DOUBLE) END AS view_to_purchase_rate,
       CASE WHEN total_purchases > 0 THEN CAST(total_revenue AS DOUBLE) / CAST(total_purchases AS DOUBLE) END AS avg_ticket
FROM dim_products
