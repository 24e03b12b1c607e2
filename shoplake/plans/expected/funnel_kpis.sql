SELECT CAST(sum(views) AS DOUBLE) AS total_views, CAST(sum(add_to_cart) AS DOUBLE) AS total_add,
       CAST(sum(purchases) AS DOUBLE) AS total_purch,
       CAST(sum(views) + sum(add_to_cart) + sum(purchases) AS DOUBLE) AS funnel_interactions,
       CAST(sum(add_to_cart) + sum(purchases) AS DOUBLE) AS funnel_intent,
       CAST(sum(purchases) AS DOUBLE) AS funnel_conversions,
       CASE WHEN sum(views) > 0 THEN CAST(sum(add_to_cart) AS DOUBLE) / CAST(sum(views) AS DOUBLE) ELSE 0.0 END AS view_to_cart,
       CASE WHEN sum(add_to_cart) > 0 THEN CAST(sum(purchases) AS DOUBLE) / CAST(sum(add_to_cart) AS DOUBLE) ELSE 0.0 END AS cart_to_purchase,
       CASE WHEN sum(views) > 0 THEN CAST(sum(purchases) AS DOUBLE) / CAST(sum(views) AS DOUBLE) ELSE 0.0 END AS view_to_purchase
FROM funnel_daily HAVING count(*) > 0
