SELECT event_date, count(*) AS total_events,
       CAST(sum(is_view_item) AS BIGINT) AS views, CAST(sum(is_add_to_cart) AS BIGINT) AS add_to_cart,
       CAST(sum(is_purchase) AS BIGINT) AS purchases,
       CASE WHEN sum(is_view_item) > 0 THEN CAST(sum(is_add_to_cart) AS DOUBLE) / CAST(sum(is_view_item) AS DOUBLE) END AS view_to_cart_rate,
       CASE WHEN sum(is_add_to_cart) > 0 THEN CAST(sum(is_purchase) AS DOUBLE) / CAST(sum(is_add_to_cart) AS DOUBLE) END AS cart_to_purchase_rate,
       CASE WHEN sum(is_view_item) > 0 THEN CAST(sum(is_purchase) AS DOUBLE) / CAST(sum(is_view_item) AS DOUBLE) END AS view_to_purchase_rate
FROM fct_events GROUP BY event_date
