SELECT event_date, currency, count(*) AS item_rows, sum(gross_revenue) AS total_revenue, sum(qty) AS total_qty
FROM fct_event_items GROUP BY event_date, currency
