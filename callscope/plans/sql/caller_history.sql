SELECT call_id, caller_company, caller_name,
       row_number() OVER w::BIGINT AS call_seq, lag(call_id) OVER w AS prev_call_id,
       (((epoch_us(started_at) - epoch_us(lag(started_at) OVER w))::DECIMAL(20,0)) / 1000000)::DECIMAL(20,6) AS seconds_since_prev
FROM sessions
WHERE call_id IS NOT NULL AND caller_name IS NOT NULL AND caller_company IS NOT NULL AND started_at IS NOT NULL
WINDOW w AS (PARTITION BY caller_company, caller_name ORDER BY started_at, call_id)
