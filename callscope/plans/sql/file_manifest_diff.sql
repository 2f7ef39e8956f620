WITH listed AS (SELECT path, modified_at FROM landing_files WHERE path LIKE '%.csv'),
loaded AS (SELECT path, modified_at FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY loaded_at DESC, modified_at DESC) AS k
           FROM load_manifest) WHERE k = 1)
SELECT coalesce(l.path, m.path) AS path,
       CASE WHEN m.path IS NULL THEN 'new' WHEN l.path IS NULL THEN 'deleted'
            WHEN l.modified_at = m.modified_at THEN 'unchanged' ELSE 'changed' END AS status,
       l.modified_at AS listed_modified_at, m.modified_at AS loaded_modified_at
FROM listed l FULL OUTER JOIN loaded m ON l.path = m.path
