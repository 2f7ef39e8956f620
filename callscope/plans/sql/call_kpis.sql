SELECT count(*)::BIGINT AS total_calls, CASE WHEN count(*) = 0 THEN NULL ELSE sum(duration_seconds)::DOUBLE / count(*) END AS avg_duration,
       count(*) FILTER (WHERE is_hangup)::BIGINT AS hangup_count FROM clean
