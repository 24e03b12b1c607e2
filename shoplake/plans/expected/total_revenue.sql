SELECT coalesce(CAST(sum(total_revenue) AS DOUBLE), 0.0) AS total_revenue FROM revenue_daily
