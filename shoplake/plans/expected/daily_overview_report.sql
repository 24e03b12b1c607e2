SELECT row_number() OVER (ORDER BY coalesce(f.event_date, r.event_date) ASC NULLS LAST) AS position,
       coalesce(f.event_date, r.event_date) AS event_date, f.* EXCLUDE (event_date), r.* EXCLUDE (event_date)
FROM funnel_daily f FULL JOIN revenue_daily r ON f.event_date IS NOT DISTINCT FROM r.event_date
