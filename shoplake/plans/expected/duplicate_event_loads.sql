SELECT event_id, count(*) AS copies,
       count(DISTINCT (event_id, event_type, event_ts, user_id, session_id, payload, inserted_at)) AS distinct_rows,
       min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at
FROM bronze_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
