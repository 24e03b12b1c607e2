SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC NULLS FIRST, event_id DESC NULLS LAST) AS recency_rank,
       event_id, event_ts, campaign_id
FROM fct_events WHERE user_id IS NOT NULL
