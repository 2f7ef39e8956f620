WITH daily AS (
    SELECT s.started_at::DATE AS call_date, c.caller_company, count(*)::BIGINT AS calls,
           count(*) FILTER (WHERE c.is_hangup)::BIGINT AS hangups
    FROM clean c JOIN sessions s ON c.call_id = s.call_id WHERE s.started_at IS NOT NULL GROUP BY ALL)
SELECT a.caller_company, a.call_date, sum(b.calls)::BIGINT AS calls_7d, sum(b.hangups)::BIGINT AS hangups_7d,
       sum(b.hangups)::DOUBLE / sum(b.calls) AS hangup_rate_7d
FROM daily a JOIN daily b ON a.caller_company = b.caller_company AND b.call_date BETWEEN a.call_date - 6 AND a.call_date
GROUP BY a.caller_company, a.call_date
