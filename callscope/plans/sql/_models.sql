-- Shared models for the reference SQL (DuckDB): raw load, typed, staged, sessions, cleaned calls.
raw AS (
    SELECT nullif("timestamp", '') AS "timestamp", nullif(call_id, '') AS call_id, nullif(name, '') AS name,
           nullif(event_type, '') AS event_type, nullif(transcript, '') AS transcript,
           nullif(company, '') AS company, source_file, record_no
    FROM call_events WHERE source_file LIKE '%.csv'
),
typed_text AS (
    SELECT call_id, event_type,
           CASE WHEN regexp_matches("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?$')
                THEN try_cast(regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) || ' ' ||
                              regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 2) AS TIMESTAMP)
           END AS "timestamp", name, company, transcript
    FROM (SELECT * FROM call_events WHERE source_file LIKE '%.csv')
),
typed AS (
    SELECT call_id, event_type,
           CASE WHEN regexp_matches("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?$')
                THEN try_cast(regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1) || ' ' ||
                              regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 2) AS TIMESTAMP)
           END AS "timestamp", name, company, transcript
    FROM raw
),
staged AS (
    SELECT call_id, event_type, "timestamp", name, company, transcript, 1::BIGINT AS rn FROM (
        SELECT *, row_number() OVER (PARTITION BY call_id, "timestamp"
            ORDER BY event_type ASC NULLS LAST, name ASC NULLS LAST, company ASC NULLS LAST, transcript ASC NULLS LAST) AS k
        FROM typed) WHERE k = 1
),
pivoted AS (
    SELECT call_id,
           max(CASE WHEN event_type = 'call_initiated' THEN "timestamp" END) AS started_at,
           max(CASE WHEN event_type = 'call_ended' THEN "timestamp" END) AS ended_at,
           max(CASE WHEN event_type = 'call_initiated' THEN name END) AS agent_name,
           max(CASE WHEN event_type = 'call_initiated' THEN company END) AS agent_company,
           max(CASE WHEN event_type = 'call_answered' THEN name END) AS caller_name,
           max(CASE WHEN event_type = 'call_answered' THEN company END) AS caller_company
    FROM staged GROUP BY call_id
),
sessions AS (
    SELECT call_id, agent_name, agent_company, caller_name, caller_company, started_at, ended_at,
           (((epoch_us(ended_at) - epoch_us(started_at))::DECIMAL(20,0)) / 1000000)::DECIMAL(20,6) AS duration_seconds,
           CASE WHEN ended_at IS NULL THEN false
                ELSE (epoch_us(ended_at) - epoch_us(started_at)) < 15000000 END AS is_hangup
    FROM pivoted
),
clean AS (
    SELECT call_id, coalesce(caller_name, 'Unknown') AS caller_name, coalesce(caller_company, 'Unknown') AS caller_company,
           coalesce(duration_seconds, 0::DECIMAL(20,6)) AS duration_seconds, coalesce(is_hangup, false) AS is_hangup
    FROM sessions
)
