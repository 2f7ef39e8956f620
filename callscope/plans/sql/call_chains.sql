WITH h AS (
    SELECT call_id, caller_company, caller_name, started_at, call_id AS cid,
           row_number() OVER w AS seq,
           CASE WHEN lag(started_at) OVER w IS NULL OR epoch_us(started_at) - epoch_us(lag(started_at) OVER w) > 86400000000
                THEN 1 ELSE 0 END AS is_start
    FROM sessions
    WHERE call_id IS NOT NULL AND caller_name IS NOT NULL AND caller_company IS NOT NULL AND started_at IS NOT NULL
    WINDOW w AS (PARTITION BY caller_company, caller_name ORDER BY started_at, call_id)),
g AS (SELECT *, sum(is_start) OVER (PARTITION BY caller_company, caller_name ORDER BY seq) AS chain_no FROM h)
SELECT call_id, first_value(call_id) OVER (PARTITION BY caller_company, caller_name, chain_no ORDER BY seq) AS chain_id,
       row_number() OVER (PARTITION BY caller_company, caller_name, chain_no ORDER BY seq)::BIGINT AS chain_pos
FROM g
