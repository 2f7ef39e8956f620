SELECT f.path AS source_file, coalesce(c.n, 0)::BIGINT AS rows_loaded
FROM landing_files f LEFT JOIN (SELECT source_file, count(*) AS n FROM call_events GROUP BY source_file) c ON c.source_file = f.path
WHERE f.path LIKE '%.csv'
