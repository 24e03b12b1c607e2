SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inserted_at DESC) AS rn FROM fct_events)
WHERE event_id IS NULL OR rn = 1
