SELECT c.check_id, k.value, count(*) AS occurrences
FROM quality_checks c JOIN key_columns k ON k.table_name = c.table_name AND k.column_name = c.column_name
WHERE c.check_name = 'unique' AND k.value IS NOT NULL
GROUP BY c.check_id, k.value HAVING count(*) > 1
