SELECT * FROM (
    SELECT CASE WHEN r.call_id IS NULL THEN 'null_call_id' WHEN r.event_type IS NULL THEN 'null_event_type'
                WHEN r."timestamp" IS NULL THEN 'null_timestamp'
                WHEN NOT regexp_matches(r."timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?$')
                     OR try_cast(regexp_extract(r."timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) || ' ' ||
                                 regexp_extract(r."timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 2) AS TIMESTAMP) IS NULL
                     THEN 'bad_timestamp'
                WHEN r.event_type NOT IN ('call_initiated', 'call_answered', 'information_provided', 'call_ended') THEN 'unknown_event_type'
           END AS reason, r.*
    FROM raw r) WHERE reason IS NOT NULL
