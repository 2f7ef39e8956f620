SELECT caller_company, count(*)::BIGINT AS calls,
       quantile_cont(duration_seconds::DOUBLE, 0.5) AS p50, quantile_cont(duration_seconds::DOUBLE, 0.9) AS p90,
       quantile_cont(duration_seconds::DOUBLE, 0.99) AS p99
FROM sessions WHERE call_id IS NOT NULL AND duration_seconds IS NOT NULL GROUP BY caller_company
