SELECT event_date, product_id, count(*) AS item_rows, sum(qty) AS total_qty, sum(gross_revenue) AS total_revenue,
       count(DISTINCT CASE WHEN event_type = 'view_item' THEN event_id END) AS views,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS purchases
FROM fct_event_items WHERE product_id IS NOT NULL GROUP BY event_date, product_id
