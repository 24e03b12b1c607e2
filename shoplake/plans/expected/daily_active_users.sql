SELECT event_date, count(DISTINCT user_id) AS active_users, count(*) AS events FROM fct_events GROUP BY event_date
