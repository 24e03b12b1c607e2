SELECT * FROM (
  SELECT CAST(1 AS INTEGER) AS stage_order, 'interactions' AS stage, funnel_interactions AS value FROM funnel_kpis
  UNION ALL SELECT CAST(2 AS INTEGER), 'intent', funnel_intent FROM funnel_kpis
  UNION ALL SELECT CAST(3 AS INTEGER), 'conversions', funnel_conversions FROM funnel_kpis)
