WITH h AS (
    SELECT caller_company, caller_name, started_at, lag(started_at) OVER w AS prev
    FROM sessions
    WHERE call_id IS NOT NULL AND caller_name IS NOT NULL AND caller_company IS NOT NULL AND started_at IS NOT NULL
    WINDOW w AS (PARTITION BY caller_company, caller_name ORDER BY started_at, call_id))
SELECT caller_company, caller_name, count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE prev IS NOT NULL AND epoch_us(started_at) - epoch_us(prev) <= 604800000000)::BIGINT AS repeats,
       min(started_at) AS first_call, max(started_at) AS last_call
FROM h GROUP BY ALL HAVING repeats > 0
