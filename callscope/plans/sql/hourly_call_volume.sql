SELECT isodow(started_at)::INTEGER AS weekday, hour(started_at)::INTEGER AS hour, count(*)::BIGINT AS calls,
       count(caller_name)::BIGINT AS answered, count(*) FILTER (WHERE is_hangup)::BIGINT AS hangups
FROM sessions WHERE call_id IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL
