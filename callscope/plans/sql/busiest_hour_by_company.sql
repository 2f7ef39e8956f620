SELECT caller_company, hour_start, calls FROM (
    SELECT *, row_number() OVER (PARTITION BY caller_company ORDER BY calls DESC, hour_start ASC) AS k FROM (
        SELECT c.caller_company, date_trunc('hour', s.started_at) AS hour_start, count(*)::BIGINT AS calls
        FROM clean c JOIN sessions s ON c.call_id = s.call_id
        WHERE s.started_at IS NOT NULL GROUP BY ALL))
WHERE k = 1
