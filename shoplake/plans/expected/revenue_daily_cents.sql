SELECT event_date, sum(q * p) AS total_revenue, sum(q) AS total_qty,
       CASE WHEN sum(q) > 0 THEN CAST(sum(q * p) AS DOUBLE) / CAST(sum(q) AS DOUBLE) END AS avg_price
FROM (SELECT CAST(e.event_ts AS DATE) AS event_date,
             CAST(json_extract_string(u.item, '$.qty') AS DECIMAL(38,0)) AS q,
             CAST(json_extract_string(u.item, '$.price') AS DECIMAL(38,2)) AS p
      FROM (SELECT * FROM bronze_events WHERE json_type(payload, '$.items') = 'ARRAY') e,
           unnest(json_extract(e.payload, '$.items[*]')) AS u(item))
GROUP BY event_date
