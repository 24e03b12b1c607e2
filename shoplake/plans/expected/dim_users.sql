SELECT a.user_id, a.first_event_ts, a.last_event_ts, a.total_events, a.total_purchases, a.last_purchase_ts,
       l.campaign_id AS last_campaign_id
FROM (SELECT user_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts, count(*) AS total_events,
             CAST(sum(is_purchase) AS BIGINT) AS total_purchases,
             max(CASE WHEN is_purchase = 1 THEN event_ts END) AS last_purchase_ts
      FROM fct_events WHERE user_id IS NOT NULL GROUP BY user_id) a
JOIN (SELECT user_id, campaign_id,
             row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC NULLS FIRST, event_id DESC NULLS LAST) AS rn
      FROM fct_events WHERE user_id IS NOT NULL) l
  ON a.user_id = l.user_id AND l.rn = 1
