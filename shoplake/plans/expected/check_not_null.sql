SELECT c.check_id, c.table_name, c.column_name,
       (SELECT count(*) FROM key_columns k WHERE k.table_name = c.table_name AND k.column_name = c.column_name AND k.value IS NULL) AS failures,
       (SELECT count(*) FROM key_columns k WHERE k.table_name = c.table_name AND k.column_name = c.column_name AND k.value IS NULL) = 0 AS passed
FROM quality_checks c WHERE c.check_name = 'not_null'
