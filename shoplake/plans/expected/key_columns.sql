SELECT 'bronze_events' AS table_name, 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS value FROM bronze_events
UNION ALL SELECT 'fct_events', 'event_id', event_id FROM fct_events
UNION ALL SELECT 'fct_events', 'user_id', user_id FROM fct_events
UNION ALL SELECT 'fct_events', 'session_id', session_id FROM fct_events
UNION ALL SELECT 'fct_events', 'campaign_id', campaign_id FROM fct_events
UNION ALL SELECT 'fct_event_items', 'event_id', event_id FROM fct_event_items
UNION ALL SELECT 'fct_event_items', 'product_id', product_id FROM fct_event_items
UNION ALL SELECT 'dim_users', 'user_id', user_id FROM dim_users
UNION ALL SELECT 'dim_sessions', 'session_id', session_id FROM dim_sessions
UNION ALL SELECT 'dim_products', 'product_id', product_id FROM dim_products
UNION ALL SELECT 'dim_campaigns', 'campaign_id', campaign_id FROM dim_campaigns
UNION ALL SELECT 'funnel_daily', 'event_date', CAST(event_date AS VARCHAR) FROM funnel_daily
UNION ALL SELECT 'revenue_daily', 'event_date', CAST(event_date AS VARCHAR) FROM revenue_daily
UNION ALL SELECT 'product_performance', 'product_id', product_id FROM product_performance
UNION ALL SELECT 'campaign_performance', 'campaign_id', campaign_id FROM campaign_performance
