SELECT caller_company, count(*) FILTER (WHERE is_hangup)::BIGINT AS hangups, count(call_id)::BIGINT AS total_calls,
       CASE WHEN count(call_id) = 0 THEN NULL ELSE (count(*) FILTER (WHERE is_hangup))::DOUBLE / count(call_id) END AS hangup_rate
FROM clean GROUP BY caller_company
