SELECT CAST(inserted_at AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('microsecond', event_ts, inserted_at) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE event_ts > inserted_at) AS future_rows,
       count(*) FILTER (WHERE event_ts IS NULL) AS null_ts_rows,
       max(CAST(trunc(date_diff('microsecond', event_ts, inserted_at) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM bronze_events GROUP BY 1
