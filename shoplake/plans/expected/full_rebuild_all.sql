SELECT 'fct_events' AS table_name, count(*) AS rows FROM fct_events
UNION ALL SELECT 'fct_event_items', count(*) FROM fct_event_items
UNION ALL SELECT 'dim_users', count(*) FROM dim_users
UNION ALL SELECT 'dim_sessions', count(*) FROM dim_sessions
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_campaigns', count(*) FROM dim_campaigns
UNION ALL SELECT 'funnel_daily', count(*) FROM funnel_daily
UNION ALL SELECT 'revenue_daily', count(*) FROM revenue_daily
UNION ALL SELECT 'product_performance', count(*) FROM product_performance
UNION ALL SELECT 'campaign_performance', count(*) FROM campaign_performance
