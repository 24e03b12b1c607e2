SELECT CAST(event_date AS TIMESTAMP) AS day, total_revenue FROM revenue_daily
