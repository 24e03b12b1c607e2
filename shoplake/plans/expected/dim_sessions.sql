SELECT a.session_id, a.session_start_ts, a.session_end_ts,
       CAST(date_diff('second', a.session_start_ts, a.session_end_ts) AS BIGINT) AS session_duration_seconds,
       a.events_count, a.views_count, a.add_to_cart_count, a.purchase_count,
       CAST(CASE WHEN a.purchase_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_purchase,
       f.user_id, f.campaign_id
FROM (SELECT session_id, min(event_ts) AS session_start_ts, max(event_ts) AS session_end_ts, count(*) AS events_count,
             CAST(sum(is_view_item) AS BIGINT) AS views_count, CAST(sum(is_add_to_cart) AS BIGINT) AS add_to_cart_count,
             CAST(sum(is_purchase) AS BIGINT) AS purchase_count
      FROM fct_events WHERE session_id IS NOT NULL GROUP BY session_id) a
JOIN (SELECT session_id, user_id, campaign_id,
             row_number() OVER (PARTITION BY session_id ORDER BY event_ts ASC NULLS FIRST, event_id ASC NULLS FIRST) AS rn
      FROM fct_events WHERE session_id IS NOT NULL) f
  ON a.session_id = f.session_id AND f.rn = 1
