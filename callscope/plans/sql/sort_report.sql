SELECT row_number() OVER (ORDER BY total_duration_seconds DESC, caller_company ASC)::BIGINT AS position, * FROM (
    SELECT caller_company, count(call_id)::BIGINT AS total_calls, sum(duration_seconds)::DOUBLE / count(*) AS avg_duration_seconds,
           sum(duration_seconds)::DOUBLE AS total_duration_seconds
    FROM clean GROUP BY caller_company)
