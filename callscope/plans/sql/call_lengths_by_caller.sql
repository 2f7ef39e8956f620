SELECT caller_company, caller_name, count(call_id)::BIGINT AS total_calls, sum(duration_seconds)::DOUBLE / count(*) AS avg_duration_seconds,
       sum(duration_seconds)::DOUBLE AS total_duration_seconds
FROM clean GROUP BY caller_company, caller_name
