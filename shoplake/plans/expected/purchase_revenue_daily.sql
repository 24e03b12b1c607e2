SELECT event_date, sum(gross_revenue) AS total_revenue, sum(qty) AS total_qty,
       CASE WHEN sum(qty) > 0 THEN CAST(sum(gross_revenue) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) END AS avg_price
FROM fct_event_items WHERE event_type = 'purchase' GROUP BY event_date
