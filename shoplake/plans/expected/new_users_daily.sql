SELECT CAST(first_event_ts AS DATE) AS first_date, count(*) AS new_users FROM dim_users GROUP BY 1
