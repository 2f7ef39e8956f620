SELECT relation, "check", "column", failures::BIGINT AS failures, failures = 0 AS passed FROM (
    SELECT 'raw_table' AS relation, 'not_null' AS "check", 'call_id' AS "column", (SELECT count(*) FROM raw WHERE call_id IS NULL) AS failures
    UNION ALL SELECT 'raw_table', 'not_null', 'event_type', (SELECT count(*) FROM raw WHERE event_type IS NULL)
    UNION ALL SELECT 'raw_table', 'not_null', 'timestamp', (SELECT count(*) FROM raw WHERE "timestamp" IS NULL)
    UNION ALL SELECT 'raw_table', 'not_null', 'name', (SELECT count(*) FROM raw WHERE name IS NULL)
    UNION ALL SELECT 'raw_table', 'not_null', 'company', (SELECT count(*) FROM raw WHERE company IS NULL)
    UNION ALL SELECT 'raw_table', 'accepted_values', 'event_type', (SELECT count(DISTINCT event_type) FROM raw
        WHERE event_type NOT IN ('call_initiated', 'call_answered', 'information_provided', 'call_ended'))
    UNION ALL SELECT 'stg_deduplicate_raw', 'not_null', 'call_id', (SELECT count(*) FROM staged WHERE call_id IS NULL)
    UNION ALL SELECT 'stg_deduplicate_raw', 'not_null', 'event_type', (SELECT count(*) FROM staged WHERE event_type IS NULL)
    UNION ALL SELECT 'stg_deduplicate_raw', 'not_null', 'timestamp', (SELECT count(*) FROM staged WHERE "timestamp" IS NULL)
    UNION ALL SELECT 'stg_deduplicate_raw', 'not_null', 'name', (SELECT count(*) FROM staged WHERE name IS NULL)
    UNION ALL SELECT 'stg_deduplicate_raw', 'not_null', 'company', (SELECT count(*) FROM staged WHERE company IS NULL)
    UNION ALL SELECT 'fct_events', 'not_null', 'call_id', (SELECT count(*) FROM staged WHERE call_id IS NULL)
    UNION ALL SELECT 'fct_events', 'not_null', 'timestamp', (SELECT count(*) FROM staged WHERE "timestamp" IS NULL)
    UNION ALL SELECT 'fct_events', 'not_null', 'event_type', (SELECT count(*) FROM staged WHERE event_type IS NULL)
    UNION ALL SELECT 'fct_events', 'not_null', 'name', (SELECT count(*) FROM staged WHERE name IS NULL)
    UNION ALL SELECT 'fct_events', 'relationships', 'call_id', (SELECT count(*) FROM staged e WHERE call_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM sessions c WHERE c.call_id = e.call_id))
    UNION ALL SELECT 'fct_calls', 'unique', 'call_id', (SELECT count(*) FROM (SELECT call_id FROM sessions
        WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1))
    UNION ALL SELECT 'fct_calls', 'not_null', 'call_id', (SELECT count(*) FROM sessions WHERE call_id IS NULL)
    UNION ALL SELECT 'fct_calls', 'not_null', 'started_at', (SELECT count(*) FROM sessions WHERE started_at IS NULL)
    UNION ALL SELECT 'fct_calls', 'not_null', 'is_hangup', (SELECT count(*) FROM sessions WHERE is_hangup IS NULL)
    UNION ALL SELECT 'fct_calls', 'assert_duration_positive', 'duration_seconds', (SELECT count(*) FROM sessions WHERE duration_seconds <= 0)
    UNION ALL SELECT 'fct_calls', 'assert_ended_after_started', 'ended_at', (SELECT count(*) FROM sessions WHERE ended_at < started_at))
