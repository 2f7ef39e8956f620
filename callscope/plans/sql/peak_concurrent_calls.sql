WITH calls AS (
    SELECT agent_company, started_at, ended_at FROM sessions
    WHERE call_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at >= started_at),
pieces AS (
    SELECT agent_company, d::DATE AS call_date,
           greatest(started_at, d::TIMESTAMP) AS ps, least(ended_at, d::TIMESTAMP + INTERVAL 1 DAY) AS pe
    FROM calls, LATERAL (SELECT unnest(generate_series(started_at::DATE::TIMESTAMP,
        greatest(started_at::DATE, (ended_at - INTERVAL 1 MICROSECOND)::DATE)::TIMESTAMP, INTERVAL 1 DAY)) AS d)),
deltas AS (SELECT agent_company, call_date, ps AS point, 1 AS delta FROM pieces
           UNION ALL SELECT agent_company, call_date, pe, -1 FROM pieces)
SELECT agent_company, call_date, max(running)::BIGINT AS peak_calls FROM (
    SELECT *, sum(delta) OVER (PARTITION BY agent_company, call_date ORDER BY point, delta
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM deltas)
GROUP BY ALL
