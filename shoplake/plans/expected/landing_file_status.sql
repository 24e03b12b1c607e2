SELECT l.file_path, l.lines, l.lines - coalesce(b.bad, 0) AS good_lines, coalesce(b.bad, 0) AS bad_lines,
       coalesce(h.n, 0) AS times_loaded, coalesce(h.n, 0) > 0 AS loaded
FROM (SELECT file_path, count(*) AS lines FROM landing_lines GROUP BY file_path) l
LEFT JOIN (SELECT file_path, count(*) AS bad FROM bad_landing_lines GROUP BY file_path) b ON l.file_path = b.file_path
LEFT JOIN (SELECT file_path, count(*) AS n FROM load_history GROUP BY file_path) h ON l.file_path = h.file_path
