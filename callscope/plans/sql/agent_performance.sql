SELECT agent_company, agent_name, count(*)::BIGINT AS calls, count(*) FILTER (WHERE is_hangup)::BIGINT AS hangups,
       (count(*) FILTER (WHERE is_hangup))::DOUBLE / count(*) AS hangup_rate,
       count(*) FILTER (WHERE ended_at IS NULL)::BIGINT AS open_calls, sum(duration_seconds)::DOUBLE / count(duration_seconds) AS avg_duration_seconds
FROM sessions WHERE call_id IS NOT NULL AND agent_name IS NOT NULL GROUP BY agent_company, agent_name
