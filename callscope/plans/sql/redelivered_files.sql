WITH held AS (
    SELECT source_file,
           min(source_file) OVER (PARTITION BY "timestamp", call_id, name, event_type, transcript, company, record_no) AS first_file,
           count(*) OVER (PARTITION BY "timestamp", call_id, name, event_type, transcript, company, record_no) AS holders
    FROM raw
),
per_first AS (
    SELECT source_file, first_file, count(*) AS n FROM held WHERE first_file <> source_file GROUP BY 1, 2
),
best AS (
    SELECT source_file, first_file AS copy_of, n AS copied_records FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, first_file ASC) AS k FROM per_first
    ) WHERE k = 1
),
totals AS (
    SELECT source_file, count(*)::BIGINT AS records, count(*) FILTER (WHERE holders > 1)::BIGINT AS shared_records
    FROM held GROUP BY 1
)
SELECT t.source_file, t.records, t.shared_records, b.copy_of,
       coalesce(b.copied_records, 0)::BIGINT AS copied_records,
       coalesce(b.copied_records, 0) = t.records AS full_copy
FROM totals t LEFT JOIN best b USING (source_file)
