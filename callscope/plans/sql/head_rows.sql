SELECT row_number() OVER (ORDER BY record_no)::BIGINT AS rank, call_id, duration_seconds
FROM call_durations ORDER BY record_no LIMIT 5
