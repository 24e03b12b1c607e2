SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_later, any_value(cohort_users) AS cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / CAST(any_value(cohort_users) AS DOUBLE) AS retention_rate
FROM (SELECT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM fct_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)
JOIN (SELECT user_id, cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
      FROM (SELECT user_id, CAST(date_trunc('week', min(event_ts)) AS DATE) AS cohort_week
            FROM fct_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY user_id)) USING (user_id)
GROUP BY cohort_week, week
