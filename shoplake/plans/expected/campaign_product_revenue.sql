SELECT campaign_id, product_id, count(*) AS item_rows, sum(qty) AS total_qty, sum(gross_revenue) AS total_revenue
FROM fct_event_items WHERE campaign_id IS NOT NULL AND product_id IS NOT NULL GROUP BY campaign_id, product_id
