SELECT file_path, line_no, reason FROM (
  SELECT file_path, line_no,
         CASE WHEN NOT coalesce(json_valid(trim(line)), false) OR trim(line) = '' OR json_type(trim(line)) <> 'OBJECT' THEN 'unparseable'
              WHEN json_extract_string(trim(line), '$.event_ts') IS NOT NULL
                   AND TRY_CAST(regexp_replace(json_extract_string(trim(line), '$.event_ts'), '([+-]\d\d:\d\d|Z)$', '') AS TIMESTAMP) IS NULL
                THEN 'bad_event_ts'
         END AS reason
  FROM landing_lines) WHERE reason IS NOT NULL
