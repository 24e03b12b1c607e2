SELECT event_id, event_ts, inserted_at,
       CAST(date_diff('day', CAST(event_ts AS DATE), CAST(inserted_at AS DATE)) AS BIGINT) AS days_late
FROM bronze_events
WHERE event_ts IS NOT NULL AND event_ts < CAST(CAST(inserted_at AS DATE) - INTERVAL 10 DAY AS TIMESTAMP)
