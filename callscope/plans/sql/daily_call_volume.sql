SELECT s.started_at::DATE AS call_date, c.caller_company, count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE c.is_hangup)::BIGINT AS hangups,
       sum(c.duration_seconds)::DOUBLE / count(*) AS avg_duration_seconds, sum(c.duration_seconds)::DOUBLE AS total_duration_seconds
FROM clean c JOIN sessions s ON c.call_id = s.call_id
WHERE s.started_at IS NOT NULL GROUP BY ALL
