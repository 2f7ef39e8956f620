SELECT f.modified_at::DATE AS file_date, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_us(f.modified_at) - epoch_us(t."timestamp") > 86400000000)::BIGINT AS late_events,
       floor(max((epoch_us(f.modified_at) - epoch_us(t."timestamp")) / 1000000.0))::BIGINT AS max_lag_seconds
FROM (SELECT CASE WHEN regexp_matches("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?$')
                THEN try_cast(regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) || ' ' ||
                              regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 2) AS TIMESTAMP)
           END AS "timestamp", source_file FROM call_events WHERE source_file LIKE '%.csv') t
JOIN landing_files f ON f.path = t.source_file
WHERE t."timestamp" IS NOT NULL GROUP BY 1
