SELECT check_id, table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
  SELECT c.check_id, c.table_name, c.column_name, c.check_name,
         CAST(CASE c.check_name
           WHEN 'not_null' THEN (SELECT count(*) FROM key_columns k WHERE k.table_name = c.table_name AND k.column_name = c.column_name AND k.value IS NULL)
           WHEN 'unique' THEN (SELECT count(*) FROM (SELECT k.value FROM key_columns k WHERE k.table_name = c.table_name AND k.column_name = c.column_name AND k.value IS NOT NULL GROUP BY k.value HAVING count(*) > 1))
           ELSE (SELECT count(*) FROM key_columns k WHERE k.table_name = c.table_name AND k.column_name = c.column_name AND k.value IS NOT NULL
                   AND NOT EXISTS (SELECT 1 FROM key_columns p WHERE p.table_name = c.to_table AND p.column_name = c.to_column AND p.value = k.value))
         END AS BIGINT) AS failures
  FROM quality_checks c)
