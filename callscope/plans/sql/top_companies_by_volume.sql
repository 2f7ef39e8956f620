SELECT * FROM (
    SELECT row_number() OVER (ORDER BY calls DESC, caller_company ASC)::INTEGER AS rank, caller_company, calls,
           calls::DOUBLE / sum(calls) OVER () AS share
    FROM (SELECT caller_company, count(*)::BIGINT AS calls FROM clean WHERE call_id IS NOT NULL GROUP BY caller_company))
WHERE rank <= 10
