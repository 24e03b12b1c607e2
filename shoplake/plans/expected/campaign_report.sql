SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, campaign_id ASC) AS position, *
FROM campaign_performance
