SELECT CAST(session_start_ts AS DATE) AS start_date, count(*) AS sessions,
       count(*) FILTER (WHERE views_count > 0) AS with_view,
       count(*) FILTER (WHERE add_to_cart_count > 0) AS with_cart,
       count(*) FILTER (WHERE purchase_count > 0) AS with_purchase,
       CAST(count(*) FILTER (WHERE purchase_count > 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS conversion_rate
FROM dim_sessions GROUP BY 1
