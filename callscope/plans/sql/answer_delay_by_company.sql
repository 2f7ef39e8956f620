WITH per_call AS (
    SELECT call_id, min(CASE WHEN event_type = 'call_initiated' THEN "timestamp" END) AS st,
           min(CASE WHEN event_type = 'call_answered' THEN "timestamp" END) AS an,
           max(CASE WHEN event_type = 'call_initiated' THEN company END) AS agent_company
    FROM staged WHERE call_id IS NOT NULL GROUP BY call_id)
SELECT agent_company, count(*)::BIGINT AS answered_calls,
       sum((((epoch_us(an) - epoch_us(st))::DECIMAL(20,0)) / 1000000)::DECIMAL(20,6))::DOUBLE / count(*) AS avg_delay_seconds,
       max((((epoch_us(an) - epoch_us(st))::DECIMAL(20,0)) / 1000000)::DECIMAL(20,6))::DOUBLE AS max_delay_seconds
FROM per_call WHERE an >= st GROUP BY agent_company
