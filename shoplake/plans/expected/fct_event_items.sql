SELECT e.event_id, e.event_type, e.event_ts, CAST(e.event_ts AS DATE) AS event_date, e.user_id, e.session_id,
       json_extract_string(e.payload, '$.campaign_id') AS campaign_id,
       json_extract_string(e.payload, '$.currency') AS currency,
       json_extract_string(u.item, '$.product_id') AS product_id,
       CAST(json_extract_string(u.item, '$.qty') AS DECIMAL(38,0)) AS qty,
       CAST(json_extract_string(u.item, '$.price') AS DECIMAL(38,0)) AS price,
       CAST(json_extract_string(u.item, '$.qty') AS DECIMAL(38,0))
         * CAST(json_extract_string(u.item, '$.price') AS DECIMAL(38,0)) AS gross_revenue,
       e.inserted_at
FROM (SELECT * FROM bronze_events WHERE json_type(payload, '$.items') = 'ARRAY') e,
     unnest(json_extract(e.payload, '$.items[*]')) AS u(item)
