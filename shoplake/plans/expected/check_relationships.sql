SELECT c.check_id, k.value, count(*) AS child_rows
FROM quality_checks c JOIN key_columns k ON k.table_name = c.table_name AND k.column_name = c.column_name
WHERE c.check_name = 'relationships' AND k.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM key_columns p WHERE p.table_name = c.to_table AND p.column_name = c.to_column AND p.value = k.value)
GROUP BY c.check_id, k.value
