SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, product_id ASC) AS position, *
FROM product_performance
